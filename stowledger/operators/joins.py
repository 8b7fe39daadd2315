"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit

from stowledger.sources.scratch import checkpoint

# The minimum table size worth pruning, and the maximum number of ids to broadcast (about 100 MB).
MIN_BYTES_TO_NARROW = 8 * 2**20
MAX_BROADCAST_IDS = 2_000_000
# The maximum number of range predicates pushed down to a Parquet scan for one batch.
MAX_RANGES = 64
# Range predicates run on every row, so use several only if they exclude this fraction of a single covering range.
MIN_PRUNED_FRACTION = 0.25

# Prunes a table to the part needed by a batch.
PruningFilter = Callable[[DataFrame], DataFrame]


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A plain join next to an aggregation on
    the same key meets neither condition, so the skewed key ends up in one task. Spark partitions a
    null-safe join by derived keys, so this join can be split anywhere in the plan, except directly after
    another lookup on the same keys. Spark still broadcasts a side whose measured size is small.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = rows.join(per_key.withColumnsRenamed(key_aliases), condition, how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def broadcast_ids_if_small(ids: DataFrame, id_count: int) -> DataFrame:
    """Add a broadcast hint if `id_count` is within the limit, to avoid shuffling the other side of the join."""
    return broadcast(ids) if id_count <= MAX_BROADCAST_IDS else ids


def anti_join_by_id(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join wide, materialized rows on their ids alone, then semi-join the result back, broadcast if small."""
    if not is_large(rows):
        return rows.join(excluded, key, "left_anti")
    ids = checkpoint(rows.select(key).join(excluded, key, "left_anti"))
    return lookup(rows, broadcast_ids_if_small(ids, ids.count()), key, "left_semi")


def prune_to_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune `table`, keeping every row whose id `key` occurs in `batch`. Other rows may also remain."""
    return build_id_filter(batch, key)(table)


def build_id_filter(batch: DataFrame, key: str) -> PruningFilter:
    """Build a reusable `prune_to_batch` filter that scans the batch at most once for any number of tables.

    Joining a small batch to a huge table would read and shuffle the whole table. Instead, the ranges covering the
    batch's ids are pushed down as literal predicates, which lets Parquet skip files and pages of a table stored
    in id order. If the id count is small enough, a broadcast semi join also filters the remaining rows.
    """

    def prepare() -> PruningFilter:
        ids = checkpoint(batch.select(key).distinct())
        id_count, non_null_count = ids.agg(count("*"), count(key)).first()
        in_ranges = _any_of(
            [_in_ranges(key, _compute_covering_ranges(ids, id_count))]
            + [isnull(key)] * (id_count - non_null_count)
        )
        if id_count > MAX_BROADCAST_IDS:
            return lambda table: table.filter(in_ranges)
        return lambda table: lookup(
            table.filter(in_ranges), broadcast(ids), key, "left_semi"
        )

    return partial(_prune_if_large, prepare=cache(prepare))


def build_range_filter(
    batch: DataFrame, column: str, overlaps: Callable[[Any, Any], Column]
) -> PruningFilter:
    """Build a filter that keeps at least the rows matching `overlaps(low, high)` for any range of batch values."""

    def prepare() -> PruningFilter:
        values = checkpoint(batch.select(column).distinct())
        condition = _any_of(
            [
                overlaps(low, high)
                for low, high in _compute_covering_ranges(values, values.count())
            ]
        )
        return lambda table: table.filter(condition)

    return partial(_prune_if_large, prepare=cache(prepare))


def is_large(table: DataFrame) -> bool:
    """Return whether a table is large enough to justify an extra job that scans only ids."""
    return _estimate_size_bytes(table) >= MIN_BYTES_TO_NARROW


def _prune_if_large(
    table: DataFrame, prepare: Callable[[], PruningFilter]
) -> DataFrame:
    return prepare()(table) if is_large(table) else table


def _compute_covering_ranges(
    values: DataFrame, value_count: int
) -> list[tuple[Any, Any]]:
    """Return ranges that cover all values of a numeric or temporal column.

    The ranges are split at the widest gaps if `value_count` is small enough to collect and splitting prunes enough.
    """
    (column,) = values.columns
    if value_count > MAX_BROADCAST_IDS:
        return [
            tuple(
                values.agg(F.min(column), F.max(column))
                .toArrow()
                .to_pylist()[0]
                .values()
            )
        ]
    sorted_values = np.sort(values.dropna().toArrow()[column].to_numpy())
    gaps = np.diff(sorted_values.astype(np.float64))
    widest_gap_indices = np.sort(np.argsort(gaps)[::-1][: MAX_RANGES - 1])
    split_indices = (
        widest_gap_indices + 1
        if gaps[widest_gap_indices].sum() >= MIN_PRUNED_FRACTION * gaps.sum()
        else []
    )
    return [
        (segment[0].item(), segment[-1].item())
        for segment in np.split(sorted_values, split_indices)
        if len(segment)
    ]


def _in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Test whether an id is in any of the ascending ranges, using binary search to limit comparisons per row."""

    def exclude_gaps_sql(subranges: Sequence[tuple[int, int]]) -> str:
        if len(subranges) == 1:
            return "true"
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        return f"({key} <= {lower[-1][1]}L AND {exclude_gaps_sql(lower)} OR {key} >= {upper[0][0]}L AND {exclude_gaps_sql(upper)})"

    return (
        col(key).between(ranges[0][0], ranges[-1][1]) & expr(exclude_gaps_sql(ranges))
        if ranges
        else lit(False)
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
