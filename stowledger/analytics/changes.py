"""Change detection between the current catalog and the state last recorded in the inventory.

Both sides are flattened, unioned and compared in a single aggregation, which spreads long lists across tasks.
A stored list that is not a JSON array of objects is treated as empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, posexplode

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.lists import parse_source_files, parse_locations
from stowledger.inventory.rollups import (
    get_fileset_files_with_paths,
    get_fileset_locations,
    sized_filesets,
)
from stowledger.inventory.upsert import filter_active
from stowledger.operators.joins import lookup
from stowledger.schemas import FILE_FIELDS
from stowledger.sources.catalog import Catalog


def inventory_files(inventory: DataFrame) -> DataFrame:
    """Explode stored file lists into one row per entry, with a 1-based `position` and the fileset's `active` flag."""
    exploded_files = posexplode(parse_source_files()).alias("index", "file")
    return inventory.select("fileset_id", "deleted_at", exploded_files).selectExpr(
        "fileset_id", "index + 1 AS position", "file.*", "deleted_at IS NULL AS active"
    )


def manifest_changes(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Return (name, path) entries whose counts differ between catalog and inventory, for filesets in both."""
    stored = inventory_files(inventory).selectExpr(
        "fileset_id", *FILE_FIELDS, "true AS stored"
    )
    current = get_fileset_files_with_paths(catalog).selectExpr(
        "fileset_id", *FILE_FIELDS, "false AS stored"
    )
    differences = (
        stored.union(current)
        .groupBy("fileset_id", *FILE_FIELDS)
        .agg(
            *aliased_exprs(
                stored_count="count_if(stored)", current_count="count_if(NOT stored)"
            )
        )
        .filter("stored_count <> current_count")
        .selectExpr(
            "*", "IF(current_count > stored_count, 'added', 'removed') AS change"
        )
    )
    return _filter_common_filesets(differences, catalog, inventory)


def location_changes(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Return added, removed and renamed (project, dataset) locations for filesets in both catalog and inventory."""
    names_expr = "struct(project_name, dataset_name)"
    key_cols = ["fileset_id", "project_id", "dataset_id"]
    stored = inventory.select("fileset_id", inline(parse_locations())).selectExpr(
        *key_cols, f"{names_expr} AS old"
    )
    current = get_fileset_locations(catalog).selectExpr(
        *key_cols, f"{names_expr} AS new"
    )
    change = """CASE WHEN count(old) = 0 THEN 'added'
                     WHEN count(new) = 0 THEN 'removed'
                     WHEN min(old) <> max(new) OR max(old) <> max(new) THEN 'renamed' END"""
    differences = (
        stored.unionByName(current, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*aliased_exprs(change=change))
        .filter("change IS NOT NULL")
    )
    return _filter_common_filesets(differences, catalog, inventory)


def group_storage_bridge(catalog: Catalog, inventory: DataFrame) -> DataFrame:
    """Reconcile each group's active bytes in the inventory with its current bytes in the catalog.

    closing = opening + added - removed + moved_in - moved_out + resized. A fileset that changes group
    is transferred at its old size, and any size change is attributed to its new group.
    """
    old = filter_active(inventory).selectExpr(
        "fileset_id", "group_id AS old_group", "coalesce(total_bytes, 0) AS old"
    )
    new = sized_filesets(catalog).selectExpr(
        "fileset_id", "group_id AS new_group", "total_bytes AS new"
    )
    ledger_entries = (
        old.join(new, "fileset_id", "full")
        .selectExpr(
            "old",
            "new",
            "old IS NOT NULL AND new IS NOT NULL AND NOT old_group <=> new_group AS moved",
            "stack(2, old_group, true, new_group, false) AS (group_id, opening)",
        )
        .filter("IF(opening, old, new) IS NOT NULL")
    )
    measures = {
        "opening_bytes": ("old", "opening"),
        "added_bytes": ("new", "old IS NULL"),
        "removed_bytes": ("old", "new IS NULL"),
        "moved_in_bytes": ("old", "moved AND NOT opening"),
        "moved_out_bytes": ("old", "moved AND opening"),
        "resized_bytes": ("new - old", "NOT opening"),
        "closing_bytes": ("new", "NOT opening"),
    }
    sum_exprs = {
        name: f"coalesce(sum(IF({condition}, {amount}, 0)), 0)"
        for name, (amount, condition) in measures.items()
    }
    return ledger_entries.groupBy("group_id").agg(*aliased_exprs(**sum_exprs))


def _filter_common_filesets(
    df: DataFrame, catalog: Catalog, inventory: DataFrame
) -> DataFrame:
    common_filesets = inventory.select("fileset_id").join(
        catalog.filesets, "fileset_id", "left_semi"
    )
    return lookup(df, common_filesets, "fileset_id", "left_semi")
