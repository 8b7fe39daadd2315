"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which avoids Python workers and time zone shifts."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra = list(Counter(actual_rows) - Counter(expected_rows))
        missing = list(Counter(expected_rows) - Counter(actual_rows))
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; extra {extra[:3]}; missing {missing[:3]}"
        )


def _rows_match(found: tuple, wanted: tuple) -> bool:
    return found == wanted or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(found, wanted)
    )
