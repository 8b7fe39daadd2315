"""The document table representation shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegralType

from stowledger.llm.staging import broadcast_if_small, stored


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by `serial`, a unique, non-null surrogate key that increases with `doc_id`.

    These rules apply to every operator:

    - Every row is a separate document, even if its ID is null or duplicated, or the whole row is a duplicate.
    - Documents are ordered by ID with nulls last, and then by text.
    - Null text is treated as an empty string.
    - Other columns are never read and may have any name. Reports omit them; filters return them unchanged.
    - Empty input produces an empty result with the usual schema.
    """

    rows: DataFrame
    serial_is_id: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Assign surrogate keys. Unique integer IDs are reused; other IDs require a sorted copy of the table."""
        original = struct("*").alias("original")
        if _has_unique_integer_ids(docs):
            return cls(
                docs.select(col("doc_id").cast("long").alias("serial"), original),
                serial_is_id=True,
            )
        # The last sort key spreads heavily duplicated rows across partitions to avoid skew.
        ordered = docs.select(original, spark_partition_id().alias("origin")).orderBy(
            asc_nulls_last("original.doc_id"), "original.text", "origin"
        )
        numbered = ordered.select(
            monotonically_increasing_id().alias("serial"), "original"
        )
        return cls(stored(numbered, "numbered-documents"), serial_is_id=False)

    @property
    def texts(self) -> DataFrame:
        """The (serial, text) rows, with null text replaced by an empty string."""
        return self.rows.selectExpr("serial", "coalesce(original.text, '') AS text")

    def with_ids(
        self, results: DataFrame, serial_col: str = "serial", id_col: str = "doc_id"
    ) -> DataFrame:
        """Replace a column of serials with the corresponding document IDs, preserving column order."""
        ids = self.rows.select(
            col("serial").alias(serial_col), col("original.doc_id").alias(id_col)
        )
        if self.serial_is_id:
            results_with_ids = results.withColumn(
                id_col, col(serial_col).cast(ids.schema[id_col].dataType)
            )
        else:
            results_with_ids = results.join(ids, serial_col)
        return results_with_ids.select(
            *(id_col if column == serial_col else column for column in results.columns)
        )

    def without(self, rejected: DataFrame) -> DataFrame:
        """Return the original rows whose serial is not in `rejected`."""
        serials = broadcast_if_small(
            stored(rejected.select("serial"), "rejected-documents")
        )
        return self.rows.join(serials, "serial", "left_anti").select("original.*")


def column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.select(name).schema[0].dataType.simpleString()


def _has_unique_integer_ids(docs: DataFrame) -> bool:
    ids = docs.select("doc_id")
    if not isinstance(ids.schema[0].dataType, IntegralType):
        return False
    return (
        ids.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count() == 0
    )
