"""Data quality checks on the catalog and the inventory, and reconciliation between the two."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowledger.analytics import changes, hygiene, integrity
from stowledger.inventory import validation
from stowledger.inventory.store import read_inventory
from stowledger.schemas import FOREIGN_KEYS
from stowledger.session import run_concurrently
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_output_path, write_and_read_back


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row-level rule violation in the inventory."""
    return validation.row_violations(read_inventory(spark, data_dir)).select(
        "fileset_id", "rule"
    )


def first_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inventory as a batch and return the violation that would abort a run, or no rows if it passes."""
    failure = validation.gate(read_inventory(spark, data_dir)).filter("NOT passed")
    return failure.selectExpr("fileset_id", "failed_rule AS rule")


def inventory_violations(
    spark: SparkSession, data_dir: str, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Copy invalid inventory rows to a quarantine directory and return the rules that each violates."""
    invalid_rows = validation.invalid_rows(read_inventory(spark, data_dir))
    return validation.row_violations(
        write_and_read_back(
            invalid_rows, new_output_path(spark, quarantine_dir, "quarantine")
        )
    )


def catalog_integrity(
    spark: SparkSession, data_dir: str, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Count null and dangling foreign keys, and copy the dangling rows to a quarantine directory per table."""
    catalog = Catalog.from_folder(spark, data_dir)
    quarantine_path = new_output_path(spark, quarantine_dir, "quarantine")

    def quarantine_dangling_rows(table: str) -> tuple[str, DataFrame]:
        return table, write_and_read_back(
            integrity.dangling_rows(catalog, table), f"{quarantine_path}/{table}"
        )

    dangling_by_table = dict(
        run_concurrently(
            spark, [partial(quarantine_dangling_rows, table) for table in FOREIGN_KEYS]
        )
    )
    return integrity.integrity_counts(catalog, dangling_by_table)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored files that belong to no existing fileset and are therefore excluded from storage totals."""
    return hygiene.orphan_files(Catalog.from_folder(spark, data_dir))


def unfiled_filesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filesets that are not fully reachable through projects and datasets, with the storage affected."""
    return hygiene.unfiled_filesets(Catalog.from_folder(spark, data_dir))


def empty_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets and projects that contain no images."""
    return hygiene.empty_containers(Catalog.from_folder(spark, data_dir))


def cross_group_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datasets that contain imports from multiple groups, which makes ownership ambiguous."""
    return hygiene.cross_group_datasets(Catalog.from_folder(spark, data_dir))


def cold_filesets(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Return cold storage candidates: old filesets whose datasets have had no imports since the cutoff."""
    return hygiene.cold_filesets(Catalog.from_folder(spark, data_dir), cutoff)


def inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored file lists to one row per file, so files can be traced after their fileset is deleted."""
    return changes.inventory_files(read_inventory(spark, data_dir))


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files added to or removed from each fileset since the inventory recorded it."""
    return changes.manifest_changes(
        Catalog.from_folder(spark, data_dir), read_inventory(spark, data_dir)
    )


def location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filesets whose locations were added, changed, removed or renamed since the inventory recorded them."""
    return changes.location_changes(
        Catalog.from_folder(spark, data_dir), read_inventory(spark, data_dir)
    )


def group_storage_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each group's storage change since the last run by new, removed, transferred and resized filesets."""
    return changes.group_storage_bridge(
        Catalog.from_folder(spark, data_dir), read_inventory(spark, data_dir)
    )
