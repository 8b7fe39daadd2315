"""Skewed joins, where one key (such as a source or a text with millions of copies) holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, pmod, sequence, xxhash64

from stowledger.operators.joins import lookup

# A key gets one salt per SAMPLED_ROWS_PER_SALT sampled rows, which corresponds to 0.1% of a large table.
SAMPLE_ROWS = 100_000
SAMPLED_ROWS_PER_SALT = 100


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys to reduce skew. The join is null-safe.

    Each hot key gets a number of salts proportional to its frequency, about a thousand in total across hot keys.
    Rows of `df` are salted by a hash of the whole row, and lookup rows are replicated for each salt. Salting only
    affects partitioning, so the result equals that of `lookup` for inner, left, left_semi and left_anti joins,
    regardless of the session configuration.

    `df` is scanned three times, so it should be a materialised table of narrow, distinct rows.
    """
    salt_count = _build_salt_count_column(df, key)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return lookup(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def _build_salt_count_column(df: DataFrame, key: str) -> Column:
    """Build the salt count for each row's key from literals, so both join sides and all task retries agree."""
    key_hash = f"xxhash64({key})"
    hot_keys = (
        df.selectExpr(f"{key_hash} AS key")
        .sample(SAMPLE_ROWS / max(df.count(), SAMPLE_ROWS), seed=0)
        .groupBy("key")
        .agg(expr(f"count(*) DIV {SAMPLED_ROWS_PER_SALT}").alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"), "key")
        .take(SAMPLE_ROWS // SAMPLED_ROWS_PER_SALT)
    )
    if not hot_keys:
        return expr("1L")
    keys, salt_counts = (
        ", ".join(f"{value}L" for value in values) for values in zip(*hot_keys)
    )
    # Spark map lookups are linear scans, so rule out non-hot keys with a hash set check first.
    return expr(
        f"IF({key_hash} IN ({keys}), map_from_arrays(array({keys}), array({salt_counts}))[{key_hash}], 1L)"
    )
