"""Storage usage by owner and group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.lists import parse_locations
from stowledger.inventory.rollups import (
    get_fileset_file_pairs,
    sized_filesets,
    with_image_counts,
)
from stowledger.inventory.upsert import filter_active
from stowledger.operators.joins import lookup
from stowledger.sources.catalog import Catalog


def usage_by_group_and_owner(catalog: Catalog) -> DataFrame:
    """Roll up counts and bytes at three levels: owner within group, group, and grand total.

    `level` distinguishes subtotal rows from rows with a null id. A shared file counts once per fileset.
    """
    measures = {
        "filesets": "count(fileset_id)",
        "source_files": "coalesce(sum(source_file_count), 0)",
        "images": "coalesce(sum(image_count), 0)",
        "uncontained_images": "coalesce(sum(uncontained_image_count), 0)",
        "total_bytes": "coalesce(sum(total_bytes), 0)",
    }
    filesets = with_image_counts(sized_filesets(catalog), catalog)
    # A rollup of empty input has no grand total row. An all-null row forces one without affecting the measures.
    null_row = filesets.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS fileset_id")
    return (
        filesets.unionByName(null_row, allowMissingColumns=True)
        .rollup("group_id", "owner_id")
        .agg(
            *aliased_exprs(
                level="CASE grouping_id() WHEN 0 THEN 'owner' WHEN 1 THEN 'group' ELSE 'total' END",
                **measures,
            )
        )
        .filter("filesets > 0 OR level = 'total'")
        .join(catalog.groups, "group_id", "left")
        .join(catalog.owners, "owner_id", "left")
        .selectExpr(
            "level", "group_id", "owner_id", "group_name", "username", *measures
        )
    )


def largest_filesets_per_group(catalog: Catalog, top_n: int) -> DataFrame:
    """Return each group's `top_n` largest filesets with their share of its bytes, breaking ties by lowest id."""
    filesets = sized_filesets(catalog)
    # Spark also applies the row_number limit before the shuffle, so no task sorts a whole group.
    largest = filesets.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY group_id ORDER BY total_bytes DESC, fileset_id) AS place",
    ).filter(f"place <= {top_n:d}")
    group_totals = filesets.groupBy("group_id").agg(
        *aliased_exprs(group_bytes="sum(total_bytes)")
    )
    return (
        lookup(largest, group_totals, "group_id")
        .join(catalog.owners, "owner_id", "left")
        .selectExpr(
            "group_id",
            "place",
            "fileset_id",
            "owner_id",
            "username",
            "total_bytes",
            "IF(group_bytes > 0, total_bytes / group_bytes, NULL) AS group_share",
        )
    )


def owner_statements(inventory: DataFrame) -> DataFrame:
    """Summarize active rows by group and owner: fileset count, bytes, largest fileset and container counts."""
    keys = ["group_id", "owner_id"]
    active = filter_active(inventory).fillna(0, ["total_bytes"])
    totals = active.groupBy(*keys).agg(
        *aliased_exprs(
            username="max_by(username, struct(last_seen_at, fileset_id))",
            filesets="count(*)",
            total_bytes="sum(total_bytes)",
            largest_fileset_id="max_by(fileset_id, struct(total_bytes, ~fileset_id))",
        )
    )
    container_counts = (
        active.select(*keys, inline(parse_locations()))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                projects="count(DISTINCT project_id)",
                datasets="count(DISTINCT dataset_id)",
            )
        )
    )
    return lookup(totals, container_counts, keys, "left").fillna(
        0, ["projects", "datasets"]
    )


def shared_file_overcount(catalog: Catalog) -> DataFrame:
    """Compute each group's reported bytes, deduplicated bytes and bytes not shared with any other group."""
    # A single pass yields one row per file and group, plus a row with holders = 0 for each file exclusive to one group.
    group_files = (
        get_fileset_file_pairs(catalog)
        .join(
            catalog.filesets.selectExpr("fileset_id", "group_id", "group_id AS holder"),
            "fileset_id",
        )
        .groupingSets(
            [["originalfile_id", "holder"], ["originalfile_id"]],
            "originalfile_id",
            "holder",
        )
        .agg(
            *aliased_exprs(
                group_id="min(group_id)",
                one_group="count(group_id) IN (0, count(*)) AND min(group_id) <=> max(group_id)",
                holders="IF(grouping(holder) = 0, count(*), 0)",
            )
        )
        .filter("one_group")
        .join(catalog.files.drop("name"), "originalfile_id")
    )
    all_groups = catalog.filesets.select("group_id")
    return (
        group_files.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            *aliased_exprs(
                memberships="coalesce(sum(holders), 0)",
                reported_bytes="coalesce(sum(holders * size_bytes), 0)",
                distinct_files="count_if(holders > 0)",
                distinct_bytes="coalesce(sum(IF(holders > 0, size_bytes, 0)), 0)",
                exclusive_bytes="coalesce(sum(IF(holders = 0, size_bytes, 0)), 0)",
            )
        )
        .selectExpr("*", "reported_bytes - distinct_bytes AS overcount_bytes")
    )
