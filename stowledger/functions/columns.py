"""Helpers for building column expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword: `agg(*aliased_exprs(files="count(*)"))`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def format_timestamp_ntz(timestamp: datetime) -> str:
    """Format a datetime with microseconds and no time zone. Timezone-aware values are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(" ", "microseconds")


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal. A plain `lit(timestamp)` would depend on the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{format_timestamp_ntz(timestamp)}'")
