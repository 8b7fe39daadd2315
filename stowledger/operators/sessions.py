"""Sessionization of time intervals.

Time is divided into buckets the size of the session gap. Intervals that start in the same bucket always
belong to the same session, so they are pre-aggregated. The per-key window then sorts at most one row per
bucket, so its size is bounded by the time range rather than the data volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs


def sessions(
    intervals: DataFrame, key: str, count_col: str, gap: timedelta
) -> DataFrame:
    """Merge intervals (key, session_start, session_end, count_col) that overlap or are at most `gap` apart."""
    agg_exprs = aliased_exprs(
        session_start="min(session_start)",
        session_end="max(session_end)",
        **{count_col: f"sum({count_col})"},
    )
    window_prefix = f"PARTITION BY {key} ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    idle_micros = f"{_microseconds_sql('session_start')} - max({_microseconds_sql('session_end')}) OVER ({window_prefix} 1 PRECEDING)"
    return (
        intervals.groupBy(
            key, *aliased_exprs(slot=_time_bucket_sql("session_start", gap))
        )
        .agg(*agg_exprs)
        .selectExpr("*", f"{idle_micros} > {gap // timedelta.resolution} AS opens")
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS session"
        )
        .groupBy(key, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def explode_time_buckets(intervals: DataFrame, gap: timedelta, reach: int) -> DataFrame:
    """Explode each interval into one row per time bucket (`slot`) it covers, plus `reach` buckets on each side."""
    buckets = f"sequence({_time_bucket_sql('session_start', gap)} - {reach:d}, {_time_bucket_sql('session_end', gap)} + {reach:d})"
    return intervals.selectExpr("*", f"explode({buckets}) AS slot")


def _microseconds_sql(timestamp_col: str) -> str:
    """Return SQL for microseconds since year 1, using plain subtraction to avoid time zone and DST effects."""
    seconds = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return f"CAST({seconds} * 1000000 AS BIGINT)"


def _time_bucket_sql(timestamp_col: str, gap: timedelta) -> str:
    return f"{_microseconds_sql(timestamp_col)} DIV {gap // timedelta.resolution}"
