"""Resolve links in blocks of adjacent ids, so that deduplication, join and aggregation share a single shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, collect_list, desc, expr, lag

from stowledger.operators.joins import is_large
from stowledger.operators.lists import block_id_sql

# The column that the output of `resolve_links` is partitioned by.
PARTITION_KEY_COLUMN = "_place"

LINKS_PER_LANE = 250_000
MAX_SALT_BUCKETS = 2000


def resolve_links(
    links: DataFrame, targets: DataFrame, key: str, target_id: str, least: str
) -> DataFrame:
    """Deduplicate links on (`key`, `target_id`), keeping the minimum `least`, and inner-join them to the targets.

    Rows with the same key and block of target ids share a `PARTITION_KEY_COLUMN` value, so `aggregate_json_arrays`
    can encode them without another shuffle. A skewed block, such as one with a target that every key links to,
    is salted by key into several buckets, and its targets are replicated to each bucket.
    """
    links, targets = (df.filter(f"{target_id} IS NOT NULL") for df in (links, targets))
    block = block_id_sql(target_id)
    bucket_count = _salt_bucket_count_sql(links, block)
    target_columns = ", ".join(
        column for column in targets.columns if column != target_id
    )
    salted_links = links.selectExpr(
        target_id,
        f"pmod(hash({key}), {bucket_count}) AS _lane",
        "true AS _is_link",
        key,
        least,
    )
    replicated_targets = targets.selectExpr(
        "*", f"explode(sequence(0, {bucket_count} - 1)) AS _lane", "false AS _is_link"
    )
    combined = salted_links.unionByName(
        replicated_targets, allowMissingColumns=True
    ).withColumn(PARTITION_KEY_COLUMN, expr(f"hash({block}, _lane)"))

    ordered_window = Window.partitionBy(target_id, PARTITION_KEY_COLUMN).orderBy(
        "_is_link", key, asc_nulls_last(least)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_targets": collect_list(
            expr(f"IF(_is_link, NULL, struct({target_columns}))")
        ).over(unbounded_window),
        "_is_repeat": lag("_is_link", 1, False).over(ordered_window)
        & lag(key).over(ordered_window).eqNullSafe(col(key)),
    }
    return (
        combined.drop("_lane")
        .repartition(PARTITION_KEY_COLUMN)
        .withColumns(window_columns)
        .filter("_is_link AND NOT _is_repeat")
        .selectExpr(key, target_id, least, PARTITION_KEY_COLUMN, "inline(_targets)")
    )


def _salt_bucket_count_sql(links: DataFrame, block: str) -> str:
    """Build SQL for the salt bucket count of a row's block. Counts are literals, so links and targets agree."""
    if not is_large(links):
        return "1"
    link_counts = links.selectExpr(f"{block} AS block").groupBy("block").count()
    skewed_blocks = (
        link_counts.filter(f"count > {LINKS_PER_LANE}")
        .orderBy(desc("count"), "block")
        .take(MAX_SALT_BUCKETS)
    )
    if not skewed_blocks:
        return "1"
    links_per_bucket = max(
        LINKS_PER_LANE, sum(count for _, count in skewed_blocks) // MAX_SALT_BUCKETS
    )
    block_ids = ", ".join(f"{block_id}L" for block_id, _ in skewed_blocks)
    bucket_counts = ", ".join(
        str(count // links_per_bucket + 1) for _, count in skewed_blocks
    )
    return f"IF({block} IN ({block_ids}), map_from_arrays(array({block_ids}), array({bucket_counts}))[{block}], 1)"
