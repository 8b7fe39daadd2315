"""Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowledger.sources.filesystem import Location


class SourceError(RuntimeError):
    """A source table or one of its declared columns is missing."""


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a data folder. It may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema, raising `SourceError` if the table or a column is missing.

    Spark would otherwise fill a missing column with nulls, so a catalog without file sizes would appear
    to use no storage.
    """
    location = Location(spark, path)
    stored_columns = location.parquet_columns() if location.exists() else None
    if stored_columns is None:
        raise SourceError(f"no table at {path}")
    missing_columns = [
        name for name in schema.names if name not in map(str.lower, stored_columns)
    ]
    if missing_columns:
        raise SourceError(f"the table at {path} lacks {', '.join(missing_columns)}")
    # Restore the declared column order, since Spark always puts partition columns last.
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
