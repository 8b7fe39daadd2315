"""Row numbers, running totals and exact medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, shiftright

from stowledger.functions.columns import aliased_exprs
from stowledger.sources.scratch import checkpoint

# Number of low bits of `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to sorted rows without shuffling them, preserving partitioning and order.

    Only the per-partition row counts are moved to a single task and broadcast.
    """
    indexed = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    indexed = indexed.withColumn("_slice", shiftright("_row", _ROW_BITS))
    partition_counts = indexed.groupBy("_slice").count()
    offsets = partition_counts.selectExpr(
        "_slice", "sum(count) OVER (ORDER BY _slice) - count AS _rows_before"
    )
    row_number = F.expr(f"_rows_before + _row % {2**_ROW_BITS} + 1")
    return indexed.join(broadcast(offsets), "_slice").select(
        *sorted_df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Add `running_<name>` and `overall_<name>` for each measure, a non-null SQL expression.

    `running_<name>` is the per-key cumulative sum up to and including the current row in `order`, which
    must have no ties. `overall_<name>` is the per-key total. Without keys, all rows form one group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned about evenly,
    each partition is summed independently, and only one subtotal per partition and key is combined.
    Range boundaries are sampled, so the partitioned rows are checkpointed before being used twice.
    """
    partition_key = f"struct({', '.join([*keys, 'spark_partition_id() AS slice'])})"
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_part", F.expr(partition_key))
    )

    key_window = (
        f"PARTITION BY {', '.join(f'_part.{key}' for key in keys)}" if keys else ""
    )
    subtotals = partitioned.groupBy("_part").agg(
        *aliased_exprs(**{name: f"sum({expr})" for name, expr in measures.items()})
    )
    offsets = subtotals.selectExpr(
        "_part",
        *(
            f"sum({name}) OVER ({key_window} ORDER BY _part.slice) - {name} AS running_{name}"
            for name in measures
        ),
        *(f"sum({name}) OVER ({key_window}) AS overall_{name}" for name in measures),
    )

    running_window = (
        f"PARTITION BY _part ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    totals = {
        f"running_{name}": F.expr(
            f"running_{name} + sum({expr}) OVER ({running_window})"
        )
        for name, expr in measures.items()
    }
    return partitioned.join(offsets, "_part").withColumns(totals).drop("_part")


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of non-null values per key, taking the lower middle value for even counts."""
    counts = df.groupBy(*keys, value_col).agg(*aliased_exprs(repeats="count(*)"))
    return compute_medians_from_counts(counts, keys, value_col, "repeats", output_col)


def compute_medians_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Compute lower medians from pre-aggregated rows: one per key and value, with its count in `count_col`."""
    return (
        with_running_totals(
            counts.filter(f"{value_col} IS NOT NULL"), keys, [value_col], rank=count_col
        )
        .filter(
            f"(overall_rank + 1) DIV 2 BETWEEN running_rank - {count_col} + 1 AND running_rank"
        )
        .selectExpr(*keys, f"{value_col} AS {output_col}")
    )
