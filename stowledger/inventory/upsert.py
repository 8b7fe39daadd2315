"""Upsert snapshots into the inventory, which holds every fileset seen by any run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from stowledger.functions.columns import aliased_exprs, timestamp_ntz_lit
from stowledger.functions.json_lists import compact_json
from stowledger.schemas import INVENTORY_SCHEMA, LIST_COLUMNS, SNAPSHOT_SCHEMA

PAYLOAD_COLUMNS = [name for name in SNAPSHOT_SCHEMA.names if name != "fileset_id"]


def filter_active(inventory: DataFrame) -> DataFrame:
    """Return the rows that are not soft-deleted."""
    return inventory.filter("deleted_at IS NULL")


def build_upsert_rows(
    inventory: DataFrame, snapshot: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the post-upsert inventory rows for the filesets in the snapshot.

    Each row takes all snapshot values, including nulls, and is marked active and last seen at `run_time`.
    Only `first_seen_at` is carried over from an existing row, so no other stored column is read.
    """
    existing = inventory.selectExpr("fileset_id", "struct(first_seen_at) AS old")
    upserted = snapshot.join(existing, "fileset_id", "left").withColumns(
        _build_lifecycle_columns(run_time)
    )
    return upserted.selectExpr(*INVENTORY_SCHEMA.names)


def upsert(inventory: DataFrame, snapshot: DataFrame, run_time: datetime) -> DataFrame:
    """Return the full inventory after the upsert. Rows missing from the snapshot are unchanged, active or not."""
    updates = {name: col(name) for name in PAYLOAD_COLUMNS} | _build_lifecycle_columns(
        run_time
    )
    old = inventory.selectExpr("fileset_id", f"struct({', '.join(updates)}) AS old")
    joined = snapshot.selectExpr("*", "true AS is_seen").join(old, "fileset_id", "full")
    columns = (
        when(col("is_seen"), new).otherwise(col(f"old.{name}")).alias(name)
        for name, new in updates.items()
    )
    return joined.select("fileset_id", *columns)


def upsert_counts(inventory: DataFrame, filesets: DataFrame) -> DataFrame:
    """Compute one row of control totals for an upsert of the given filesets, using only their IDs."""
    existing = inventory.selectExpr("fileset_id", "deleted_at IS NULL AS was_active")
    joined = existing.join(
        filesets.selectExpr("fileset_id", "true AS present"), "fileset_id", "full"
    )
    return joined.agg(
        *aliased_exprs(
            existing_before="count(was_active)",
            inserted="count_if(was_active IS NULL)",
            refreshed="count_if(present AND was_active)",
            revived="count_if(present AND NOT was_active)",
            retained_active="count_if(present IS NULL AND was_active)",
            retained_deleted="count_if(present IS NULL AND NOT was_active)",
            active_after="count_if(present OR was_active)",
        )
    )


def upsert_preview(inventory: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the upsert `action`, `changed_columns` and `bytes_change` for each fileset in either input.

    Lists are compared by element order, field values and JSON types; whitespace and key order are ignored.
    """
    old = inventory.selectExpr(
        "fileset_id", f"struct({', '.join(PAYLOAD_COLUMNS)}, deleted_at) AS old"
    )
    new = snapshot.selectExpr(
        "fileset_id", f"struct({', '.join(PAYLOAD_COLUMNS)}) AS new"
    )
    changed_columns = concat_ws(",", *map(_name_if_changed, PAYLOAD_COLUMNS))
    return (
        old.join(new, "fileset_id", "full")
        .withColumn(
            "changed_columns",
            when(expr("old IS NOT NULL AND new IS NOT NULL"), changed_columns),
        )
        .selectExpr(
            "fileset_id",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'retain'
                    WHEN old.deleted_at IS NOT NULL THEN 'revive'
                    WHEN changed_columns <> '' THEN 'update'
                    ELSE 'unchanged' END AS action""",
            "changed_columns",
            "IF(new IS NULL, 0, new.total_bytes - coalesce(old.total_bytes, 0)) AS bytes_change",
        )
    )


def _build_lifecycle_columns(run_time: datetime) -> dict[str, Column]:
    now = timestamp_ntz_lit(run_time)
    return {
        "first_seen_at": when(isnull("old"), now).otherwise(col("old.first_seen_at")),
        "last_seen_at": now,
        "deleted_at": expr("CAST(NULL AS TIMESTAMP_NTZ)"),
    }


def _name_if_changed(column: str) -> Column:
    if column not in LIST_COLUMNS:
        return expr(f"IF(old.{column} <=> new.{column}, NULL, '{column}')")
    # Databases serialize JSON with their own whitespace and key order, so normalize the stored list.
    old = col(f"old.{column}")
    new = col(f"new.{column}")
    return when(
        (old == new) | (compact_json(f"old.{column}", LIST_COLUMNS[column]) == new),
        None,
    ).otherwise(column)
