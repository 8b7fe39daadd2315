"""Storage over time: growth, spikes, quotas, chargeback and retention.

Window functions run on daily or monthly aggregates, so partition size is bounded by the date range
regardless of group size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, explode, expr, lit, product

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.rollups import get_filesets_with_import_time, with_file_totals
from stowledger.operators.ordered import with_running_totals
from stowledger.sources.catalog import Catalog

_IMPORT_DAY = "CAST(imported_at AS DATE)"
_IMPORT_MONTH = f"trunc({_IMPORT_DAY}, 'month')"


def monthly_storage_growth(catalog: Catalog) -> DataFrame:
    """Compute monthly added and cumulative bytes per group, from its first import to the latest import overall."""
    month_window = "PARTITION BY group_id ORDER BY month"
    end_month_exclusive = (
        get_filesets_with_import_time(catalog)
        .agg(expr(f"add_months(max({_IMPORT_MONTH}), 1)"))
        .scalar()
    )
    monthly_totals = (
        _get_imports_with_totals(catalog)
        .groupBy("group_id", *aliased_exprs(month=_IMPORT_MONTH))
        .agg(*aliased_exprs(filesets="count(*)", added_bytes="sum(total_bytes)"))
        .withColumn(
            "next_month",
            coalesce(expr(f"lead(month) OVER ({month_window})"), end_month_exclusive),
        )
    )
    gap_filled_totals = monthly_totals.selectExpr(
        "*",
        "explode(sequence(0, CAST(months_between(next_month, month) AS INT) - 1)) AS later",
    ).selectExpr(
        "group_id",
        "add_months(month, later) AS month",
        "IF(later = 0, filesets, 0) AS filesets",
        "IF(later = 0, added_bytes, 0) AS added_bytes",
    )
    return gap_filled_totals.selectExpr(
        "*",
        f"sum(added_bytes) OVER ({month_window}) AS cumulative_bytes",
        f"lag(added_bytes, 12) OVER ({month_window}) AS year_ago_added_bytes",
    )


def import_spikes(catalog: Catalog, lookback_days: int, factor: int) -> DataFrame:
    """Return daily imports per group, flagging days whose bytes exceed `factor` times the trailing average.

    The average covers the previous `lookback_days` days and ignores days without imports.
    """
    lookback_window = f"PARTITION BY group_id ORDER BY unix_date(day) RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING"
    exceeds_threshold = f"CAST(day_bytes AS DECIMAL(19, 0)) * prior_days > CAST(prior_bytes AS DECIMAL(19, 0)) * {factor:d}"
    return (
        _get_imports_with_totals(catalog)
        .groupBy("group_id", *aliased_exprs(day=_IMPORT_DAY))
        .agg(*aliased_exprs(filesets="count(*)", day_bytes="sum(total_bytes)"))
        .selectExpr(
            "*",
            f"coalesce(sum(day_bytes) OVER ({lookback_window}), 0) AS prior_bytes",
            f"CAST(count(*) OVER ({lookback_window}) AS INT) AS prior_days",
        )
        .selectExpr("*", f"prior_bytes > 0 AND {exceeds_threshold} AS is_spike")
    )


def quota_crossings(catalog: Catalog, quotas: Sequence[int]) -> DataFrame:
    """Return the first import at which each owner's running byte total reached each quota."""
    imports = (
        _get_imports_with_totals(catalog)
        .filter("owner_id IS NOT NULL")
        .drop("group_id", "creation_id")
    )
    running_totals = with_running_totals(
        imports,
        ["owner_id"],
        ["imported_at", "fileset_id"],
        imports="1",
        bytes="total_bytes",
    )
    crossing_expr = "struct(fileset_id, imported_at, running_imports AS import_number, running_bytes)"
    return (
        explode_crossed_quotas(
            running_totals, "running_bytes - total_bytes", "running_bytes", quotas
        )
        .groupBy("owner_id", "quota_bytes")
        .agg(*aliased_exprs(first=f"min_by({crossing_expr}, running_imports)"))
        .select("owner_id", "quota_bytes", "first.*")
    )


def explode_crossed_quotas(
    df: DataFrame, before_expr: str, after_expr: str, quotas: Sequence[int]
) -> DataFrame:
    """Emit one row, with `quota_bytes`, for each positive quota where `before_expr < quota <= after_expr`."""
    exploded_quotas = explode(lit(sorted(set(quotas))).cast("array<bigint>"))
    return df.withColumn("quota_bytes", exploded_quotas).filter(
        f"{before_expr} < quota_bytes AND {after_expr} >= quota_bytes"
    )


def group_monthly_byte_days(inventory: DataFrame, run_date: date) -> DataFrame:
    """Compute fileset-days, byte-days and peak bytes per group and month, for days before `run_date`.

    A fileset counts toward a day if it had been seen and not yet deleted at the start of that day. To avoid
    exploding each fileset by day, it emits a positive delta on its first day and a negative one after its last.
    """
    run_date_sql = f"DATE '{run_date}'"
    active_intervals = inventory.selectExpr(
        "group_id",
        "CAST(greatest(total_bytes, 0) AS DECIMAL(19, 0)) AS weight",
        f"{_ceil_to_day('first_seen_at')} AS held_from",
        f"least({_ceil_to_day('deleted_at')}, {run_date_sql}) AS held_until",
    ).filter("held_from < held_until")
    daily_deltas = (
        active_intervals.selectExpr(
            "group_id",
            "weight",
            "stack(2, held_from, 1, held_until, -1) AS (day, sign)",
        )
        .groupBy("group_id", "day")
        .agg(*aliased_exprs(filesets="sum(sign)", bytes="sum(sign * weight)"))
    )
    day_window = "PARTITION BY group_id ORDER BY day"
    usage_intervals = daily_deltas.selectExpr(
        "group_id",
        "day",
        f"datediff(lead(day) OVER ({day_window}), day) AS days",
        f"sum(filesets) OVER ({day_window}) AS filesets",
        f"sum(bytes) OVER ({day_window}) AS bytes",
    ).filter("filesets > 0")
    return (
        usage_intervals.selectExpr("*", "explode(sequence(0, days - 1)) AS later")
        .groupBy(
            "group_id", *aliased_exprs(month="trunc(date_add(day, later), 'month')")
        )
        .agg(
            *aliased_exprs(
                fileset_days="sum(filesets)",
                byte_days="CAST(sum(bytes) AS DECIMAL(38, 0))",
                peak_bytes="CAST(max(bytes) AS BIGINT)",
            )
        )
    )


def fileset_survival(inventory: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each yearly cohort, at every age with at least one deletion."""
    ages = inventory.selectExpr(
        "year(first_seen_at) AS cohort_year",
        f"datediff(coalesce(CAST(deleted_at AS DATE), DATE '{run_date}'), CAST(first_seen_at AS DATE)) AS age_days",
        "deleted_at",
    ).filter("age_days >= 0")
    survival = product(expr("1 - deleted / at_risk")).over(
        Window.partitionBy("cohort_year").orderBy("age_days")
    )
    return (
        ages.groupBy("cohort_year", "age_days")
        .agg(*aliased_exprs(filesets="count(*)", deleted="count(deleted_at)"))
        .selectExpr(
            "cohort_year",
            "age_days",
            "sum(filesets) OVER (PARTITION BY cohort_year ORDER BY age_days DESC) AS at_risk",
            "deleted",
        )
        .filter("deleted > 0")
        .withColumn("survival", survival)
    )


def _get_imports_with_totals(catalog: Catalog) -> DataFrame:
    return with_file_totals(get_filesets_with_import_time(catalog), catalog)


def _ceil_to_day(timestamp_col: str) -> str:
    """Build a SQL expression for the first date that starts at or after the timestamp."""
    date_expr = f"CAST({timestamp_col} AS DATE)"
    return f"date_add({date_expr}, IF({timestamp_col} > CAST({date_expr} AS TIMESTAMP_NTZ), 1, 0))"
