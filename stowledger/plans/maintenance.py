"""Table maintenance jobs that run on a working copy of the inventory."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stowledger.inventory import maintenance
from stowledger.inventory.rollups import sized_filesets
from stowledger.inventory.run import run_accounting
from stowledger.inventory.store import FolderInventory, read_inventory
from stowledger.plans.defaults import PURGE_CUTOFF, RUN_TIME, create_working_copy
from stowledger.schemas import LIFECYCLE_SCHEMA
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def inventory_soft_delete(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Soft-delete rows whose fileset is no longer in the catalog; log an error and skip if the catalog is empty."""
    inventory = create_working_copy(spark, data_dir)
    previous_status = inventory.read().selectExpr(
        "fileset_id", "deleted_at IS NULL AS was_active"
    )
    try:
        maintenance.soft_delete(
            inventory, Catalog.from_folder(spark, data_dir).filesets, run_time
        )
    except maintenance.EmptyCatalogError as exc:
        log.error(exc)
    return (
        inventory.read()
        .join(previous_status, "fileset_id")
        .selectExpr(
            "fileset_id",
            "total_bytes",
            "first_seen_at",
            "last_seen_at",
            "deleted_at",
            "was_active AND deleted_at IS NOT NULL AS marked_now",
        )
    )


def inventory_purge(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = PURGE_CUTOFF
) -> DataFrame:
    """Move rows soft-deleted before the cutoff to an archive, and return all rows tagged with their store."""
    inventory = create_working_copy(spark, data_dir)
    archive = maintenance.open_archive_table(spark, new_scratch_path(spark, "archive"))
    maintenance.purge(inventory, archive, cutoff)
    return (
        archive.read()
        .withColumn("store", lit("archive"))
        .unionByName(
            inventory.read().withColumn("store", lit("inventory")),
            allowMissingColumns=True,
        )
        .select(
            "fileset_id",
            "store",
            "archive_year",
            "total_bytes",
            "source_files",
            "deleted_at",
        )
    )


def inventory_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = PURGE_CUTOFF,
    versions_kept: int = 2,
) -> DataFrame:
    """Upsert, soft-delete and purge, then expire old versions and return the rows of the retained versions.

    Each of the three steps commits one version. The job stops if the snapshot fails validation.
    """
    catalog = Catalog.from_folder(spark, data_dir)
    inventory = create_working_copy(spark, data_dir)
    if (
        run_accounting(
            catalog, inventory, None, dry_run="false", run_time=run_time
        ).exit_status
        == 0
    ):
        maintenance.soft_delete(inventory, catalog.filesets, run_time)
        maintenance.purge(
            inventory,
            maintenance.open_archive_table(spark, new_scratch_path(spark, "archive")),
            cutoff,
        )
        inventory.table.expire(versions_kept)
    table = FolderInventory(spark, inventory.table.path).table
    columns = ["fileset_id", "total_bytes", "source_files", *LIFECYCLE_SCHEMA.names]
    version_dfs = (
        table.read(version).selectExpr(f"{version.number} AS version", *columns)
        for version in table.versions()
    )
    return reduce(DataFrame.union, version_dfs)


def inventory_history(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Seed a history table from the inventory and merge in the catalog, keeping previous owners, groups and sizes."""
    history = maintenance.open_history_table(spark, new_scratch_path(spark, "history"))
    history.replace(maintenance.build_initial_history(read_inventory(spark, data_dir)))
    maintenance.record_history(
        history, sized_filesets(Catalog.from_folder(spark, data_dir)), run_time
    )
    return history.read()
