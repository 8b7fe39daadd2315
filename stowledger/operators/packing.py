"""Bin packing within groups of any size."""

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs
from stowledger.operators.joins import lookup
from stowledger.operators.kernels import pack_best_fit
from stowledger.sources.scratch import checkpoint

ITEMS_PER_TASK = 100_000


def pack_bins(
    items: DataFrame, capacity: int, items_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Add a `bin` column, numbered consecutively from 1 within each pool, to (pool, item, size), all bigint.

    Items must be unique, with sizes between 1 and `capacity`. The result does not depend on the
    input row order.

    Each pool is hashed into buckets (`lot`) of about `items_per_task` items, and each bucket is packed with
    best-fit decreasing. A second pass treats the least-full bin of each bucket as a single item and repacks
    these across the pool. At most one bin per pool is left half empty, so a pool whose total size requires
    m bins never uses more than 2m - 1, and usually close to m.
    """

    def pack_groups(df: DataFrame, *keys: str) -> DataFrame:
        schema = ", ".join(f"{column} BIGINT" for column in (*df.columns, "bin"))
        return df.groupBy(*keys).applyInArrow(
            lambda group: pack_best_fit(group, capacity), schema
        )

    bucket_counts = items.groupBy("pool").agg(
        *aliased_exprs(lots=f"ceil(count(*) / {items_per_task:d})")
    )
    bucketed = lookup(items, bucket_counts, "pool").selectExpr(
        "pool", "pmod(xxhash64(item), lots) AS lot", "item", "size"
    )
    first_pass = checkpoint(pack_groups(bucketed, "pool", "lot"))

    bucket_stats = first_pass.groupBy("pool", "lot").agg(
        *aliased_exprs(size="sum(IF(bin = 0, size, 0))", full_bins="max(bin)")
    )
    bin_offsets = pack_groups(
        bucket_stats.withColumnRenamed("lot", "item"), "pool"
    ).selectExpr(
        "pool",
        "item AS lot",
        "sum(full_bins) OVER (PARTITION BY pool ORDER BY item) - full_bins AS bins_before",
        "sum(full_bins) OVER (PARTITION BY pool) + bin + 1 AS leftover_bin",
    )
    return lookup(first_pass, bin_offsets, ["pool", "lot"]).selectExpr(
        "pool", "item", "size", "IF(bin = 0, leftover_bin, bins_before + bin) AS bin"
    )
