"""Aggregation of rows into one ordered JSON array per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.json_lists import to_json_object

BLOCK_BITS = 14


def block_id_sql(int_expr: str) -> str:
    """Return SQL that maps an integer to the id of its block of consecutive values."""
    return f"shiftright({int_expr}, {BLOCK_BITS})"


def aggregate_json_arrays(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    name: str,
    listed: str = "true",
    placed_by: Sequence[str] = (),
    **sum_exprs: str,
) -> DataFrame:
    """Aggregate `fields` into a JSON array column `name` per key, and sum each expression in `sum_exprs`.

    Elements are sorted by `order`, nulls last. Those columns must uniquely identify a row within its key,
    and the last must be an integer. Rows that fail the SQL predicate `listed` contribute only to the sums.

    No single task collects all the rows of a key. Rows are serialized, sorted and concatenated in blocks
    of at most 2^BLOCK_BITS consecutive values of that integer, so the final per-key aggregation only
    concatenates the blocks. The array is a single value, so Spark limits it to 2 GB.

    If the input is partitioned by columns that are constant within each key's block, pass them in
    `placed_by` to avoid the shuffle for the block-level aggregation.
    """
    *leading_cols, int_col = order
    element_json = when(F.expr(listed), to_json_object(fields))
    subtotals = {alias: f"sum({expr})" for alias, expr in sum_exprs.items()}
    blocks = (
        df.select(
            "*",
            element_json.alias("_text"),
            *aliased_exprs(_block=block_id_sql(int_col)),
        )
        .groupBy(key, *leading_cols, "_block", *placed_by)
        .agg(
            *aliased_exprs(
                _text=f"IF(count(_text) > 0, {_ordered_concat_sql([int_col])}, NULL)",
                **subtotals,
            )
        )
    )
    block_order = [
        *(f"{column} IS NULL, {column}" for column in leading_cols),
        "_block",
    ]
    totals = {alias: f"coalesce(sum({alias}), 0)" for alias in sum_exprs}
    return blocks.groupBy(key).agg(
        *aliased_exprs(
            **totals, **{name: f"concat('[', {_ordered_concat_sql(block_order)}, ']')"}
        )
    )


def _ordered_concat_sql(order: Sequence[str]) -> str:
    return f"concat_ws(',', sort_array(collect_list(struct({', '.join(order)}, _text)))._text)"
