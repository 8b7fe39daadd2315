"""Forecast each group's storage growth with a linear trend."""

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs


def storage_growth_forecast(monthly_growth: DataFrame, months: int) -> DataFrame:
    """Fit a least-squares trend to each group's monthly `added_bytes` and extrapolate it `months` months ahead.

    The monthly series must have no gaps, and groups with fewer than two months are omitted. Forecast growth is
    clamped at zero, so the forecast total never decreases.
    """
    # The sums are exact decimals, so a flat history has a slope of exactly zero.
    observations = monthly_growth.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY group_id ORDER BY month) - 1 AS x",
        "CAST(added_bytes AS DECIMAL(19, 0)) AS y",
    )
    trends = (
        observations.groupBy("group_id")
        .agg(
            *aliased_exprs(
                n="count(*)",
                sum_y="sum(y)",
                sum_xy="sum(x * y)",
                last_month="max(month)",
            )
        )
        .filter("n >= 2")
        .selectExpr(
            "*",
            "6 * CAST(2 * sum_xy - (n - 1) * sum_y AS DOUBLE) / (n * (n * n - 1)) AS trend_bytes",
        )
    )
    forecast = trends.selectExpr(
        "*", f"explode(sequence(1, {months:d})) AS step"
    ).selectExpr(
        "*",
        "greatest(CAST(sum_y AS DOUBLE) / n + trend_bytes * ((n - 1) / 2 + step), 0) AS forecast_added_bytes",
    )
    return forecast.selectExpr(
        "group_id",
        "add_months(last_month, step) AS month",
        "trend_bytes",
        "forecast_added_bytes",
        "sum_y + sum(forecast_added_bytes) OVER (PARTITION BY group_id ORDER BY step) AS forecast_total_bytes",
    )
