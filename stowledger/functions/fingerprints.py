"""Fingerprints for checking whether two groups contain the same rows without collecting either group."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_HEX_DIGITS_PER_PART = 15
_NUM_DIGEST_PARTS = 2


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 hex digest of the columns, or null if any is null. Only the first may be a string column."""
    concat_expr = " || ':' || ".join(f"CAST({column} AS STRING)" for column in columns)
    return expr(f"sha2({concat_expr}, 256)")


def multiset_fingerprint(digest_col: str) -> Column:
    """Aggregate `row_digest` values into a fingerprint that is order-independent but sensitive to duplicates.

    Sums 120 bits of each digest, which allows partial aggregation before the shuffle. Among 10^12
    groups, the probability of any collision is below 10^-12.
    """
    part_sums = [
        f"sum(CAST(CAST(conv(substring({digest_col}, {1 + part * _HEX_DIGITS_PER_PART}, {_HEX_DIGITS_PER_PART}), 16, 10)"
        " AS BIGINT) AS DECIMAL(28, 0)))"
        for part in range(_NUM_DIGEST_PARTS)
    ]
    return expr(
        f"unhex(sha2(concat_ws(':', count({digest_col}), {', '.join(part_sums)}), 256))"
    )
