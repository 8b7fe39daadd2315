"""Plans for the fileset snapshot, its intermediate tables and its report."""

from pyspark.sql import DataFrame, SparkSession

from stowledger.inventory import report, rollups, snapshot
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_output_path


def fileset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one accounting row per fileset: owner, group, import time, counts, bytes, files and locations."""
    return snapshot.fileset_snapshot(Catalog.from_folder(spark, data_dir))


def fileset_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, group and import time of each fileset."""
    return snapshot.fileset_attribution(Catalog.from_folder(spark, data_dir))


def file_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fileset's distinct files as a flat table, for file lists too large for a single row."""
    fileset_files = rollups.get_fileset_files_with_paths(
        Catalog.from_folder(spark, data_dir)
    )
    return fileset_files.selectExpr(
        "fileset_id",
        "originalfile_id",
        "client_path",
        "name AS original_name",
        "size_bytes",
    )


def file_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate files and bytes per fileset id, including ids whose fileset no longer exists."""
    return rollups.file_rollup(Catalog.from_folder(spark, data_dir))


def image_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fileset's images, and how many of them belong to no dataset."""
    return rollups.aggregate_image_counts(Catalog.from_folder(spark, data_dir))


def fileset_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets that contain each fileset's images."""
    return rollups.fileset_datasets(Catalog.from_folder(spark, data_dir))


def fileset_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects and datasets that contain each fileset's images, as a flat table."""
    return rollups.get_fileset_locations(Catalog.from_folder(spark, data_dir))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fileset's projects and datasets into one ordered JSON array."""
    return rollups.aggregate_locations(Catalog.from_folder(spark, data_dir))


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fileset count and the total size in bytes, as formatted text and in gigabytes."""
    return report.storage_summary(
        rollups.sized_filesets(Catalog.from_folder(spark, data_dir))
    )


def fileset_report(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Write the human-readable report, three lines per fileset in id order, and return its lines."""
    return report.write_numbered_report(
        fileset_snapshot(spark, data_dir), new_output_path(spark, report_dir, "report")
    )
