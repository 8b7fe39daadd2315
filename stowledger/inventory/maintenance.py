"""Maintenance tasks that run separately from the accounting job: soft deletion, purging and history tracking."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year
from pyspark.sql.types import IntegerType, StructType

from stowledger.functions.columns import aliased_exprs, timestamp_ntz_lit
from stowledger.inventory.store import FolderInventory
from stowledger.inventory.upsert import filter_active
from stowledger.operators.joins import anti_join_by_id, lookup
from stowledger.schemas import INVENTORY_SCHEMA, LONG, TIME, build_schema
from stowledger.sources.versioned import VersionedTable

ARCHIVE_SCHEMA = StructType(
    INVENTORY_SCHEMA.fields + build_schema(archive_year=IntegerType()).fields
)
HISTORY_SCHEMA = build_schema(
    fileset_id=LONG,
    version=IntegerType(),
    owner_id=LONG,
    group_id=LONG,
    total_bytes=LONG,
    valid_from=TIME,
    valid_to=TIME,
)
_TRACKED_COLUMNS_STRUCT = "struct(owner_id, group_id, total_bytes)"


class EmptyCatalogError(RuntimeError):
    """Raised when the catalog has no filesets, which suggests a broken export rather than a mass deletion."""


def soft_delete(
    inventory: FolderInventory, filesets: DataFrame, run_time: datetime
) -> None:
    """Set `deleted_at` on active rows whose fileset is no longer in the catalog. Only those rows are written."""
    if filesets.isEmpty():
        raise EmptyCatalogError(
            "the catalog has no filesets; nothing was marked as deleted"
        )

    def mark_deleted(existing: DataFrame) -> DataFrame:
        return anti_join_by_id(
            filter_active(existing), filesets, "fileset_id"
        ).withColumn("deleted_at", timestamp_ntz_lit(run_time))

    inventory.table.add(mark_deleted)


def open_archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of purged inventory rows, partitioned by year of deletion."""
    return VersionedTable(spark, path, ARCHIVE_SCHEMA, partition_by=["archive_year"])


def purge(
    inventory: FolderInventory,
    archive: VersionedTable,
    cutoff: datetime,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Move the rows deleted before `cutoff` from the inventory to the archive.

    The archive is committed first, skipping rows it already contains. A job that fails before the
    inventory commit therefore loses no data and can be retried without creating duplicates.
    Every purge commits one inventory version, but no rows are rewritten if none have expired.
    """
    is_expired = coalesce(col("deleted_at") < timestamp_ntz_lit(cutoff), lit(False))
    if inventory.read().filter(is_expired).isEmpty():
        inventory.table.add(lambda existing: existing.filter("false"))
        return

    def archive_and_drop_expired(existing: DataFrame) -> DataFrame:
        expired = existing.filter(is_expired).withColumn(
            "archive_year", year("deleted_at")
        )
        archive.add(
            lambda archived: lookup(
                expired, archived, ["fileset_id", "deleted_at"], "left_anti"
            )
        )
        return existing.filter(~is_expired)

    inventory.table.replace(archive_and_drop_expired, before_commit)


def open_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the SCD Type 2 table that tracks each fileset's owner, group and size over time."""
    return VersionedTable(spark, path, HISTORY_SCHEMA, key=["fileset_id", "version"])


def build_initial_history(inventory: DataFrame) -> DataFrame:
    """Build the initial history: each inventory row becomes version 1, valid from `first_seen_at` to `deleted_at`."""
    return inventory.selectExpr(
        "fileset_id",
        "1 AS version",
        "owner_id",
        "group_id",
        "total_bytes",
        "first_seen_at AS valid_from",
        "deleted_at AS valid_to",
    )


def compute_history_changes(
    history: DataFrame, filesets: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the SCD Type 2 rows to upsert so the history reflects the given filesets' owners, groups and sizes.

    A fileset gets a new version unless its latest version is open and unchanged. A superseded open
    version is closed at `run_time`. Filesets absent from the input are left unchanged.
    """
    latest = history.groupBy("fileset_id").agg(
        *aliased_exprs(
            last=f"max_by(struct(version, {_TRACKED_COLUMNS_STRUCT} AS state, valid_from, valid_to), version)"
        )
    )
    changed = (
        filesets.selectExpr("fileset_id", f"{_TRACKED_COLUMNS_STRUCT} AS state")
        .join(latest, "fileset_id", "left")
        .filter("last IS NULL OR last.valid_to IS NOT NULL OR last.state <> state")
        .withColumn("now", timestamp_ntz_lit(run_time))
    )
    new_row = "struct(coalesce(last.version, 0) + 1 AS version, state, now AS valid_from, NULL AS valid_to)"
    closed_row = "struct(last.version, last.state, last.valid_from, now AS valid_to)"
    rows_expr = f"IF(last IS NOT NULL AND last.valid_to IS NULL, array({closed_row}, {new_row}), array({new_row}))"
    return changed.selectExpr("fileset_id", f"inline({rows_expr})").select(
        "fileset_id", "version", "state.*", "valid_from", "valid_to"
    )


def record_history(
    history: VersionedTable, filesets: DataFrame, run_time: datetime
) -> None:
    """Commit the result of `compute_history_changes`. Recording the same filesets again adds no rows."""
    history.add(lambda existing: compute_history_changes(existing, filesets, run_time))
