"""File-level reports: format usage, size distribution, sequence gaps and audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import extension
from stowledger.inventory.rollups import (
    get_fileset_file_pairs,
    get_fileset_files,
    filter_existing_filesets,
)
from stowledger.operators.ordered import (
    compute_medians_from_counts,
    with_running_totals,
)
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# Frame numbers have at most nine digits, so a sequence has at most 2^15 blocks of 2^15 numbers.
_MAX_FRAME_DIGITS = 9
_FRAME_BLOCK_BITS = 15


def file_format_usage(catalog: Catalog) -> DataFrame:
    """Compute file count, fileset count, total bytes and exact median size per extension, for files in a fileset.

    Files with a null or negative size count as unsized and are excluded from the byte total and the median.
    """
    files = catalog.files.select(
        "originalfile_id",
        extension("name").alias("extension"),
        *aliased_exprs(size="IF(size_bytes >= 0, size_bytes, NULL)"),
    )
    fileset_files = checkpoint(
        filter_existing_filesets(get_fileset_file_pairs(catalog), catalog).join(
            files, "originalfile_id"
        )
    )
    fileset_counts = fileset_files.groupBy("extension").agg(
        *aliased_exprs(filesets="count(DISTINCT fileset_id)")
    )
    size_counts = checkpoint(
        fileset_files.groupBy("extension", "size").agg(
            *aliased_exprs(files="count(DISTINCT originalfile_id)")
        )
    )
    totals = size_counts.groupBy("extension").agg(
        *aliased_exprs(
            files="sum(files)",
            unsized_files="sum(IF(size IS NULL, files, 0))",
            total_bytes="coalesce(sum(size * files), 0)",
        )
    )
    return (
        totals.join(fileset_counts, "extension")
        .join(
            compute_medians_from_counts(
                size_counts, ["extension"], "size", "files", "median_bytes"
            ),
            "extension",
            "left",
        )
        .select(
            "extension",
            "files",
            "unsized_files",
            "filesets",
            "total_bytes",
            "median_bytes",
        )
    )


def file_size_histogram(catalog: Catalog) -> DataFrame:
    """Aggregate file counts and bytes by `size_class`: the bit length of the size, -1 if negative, -2 if null."""
    size_class = """CASE WHEN size_bytes IS NULL THEN -2 WHEN size_bytes < 0 THEN -1
                         WHEN size_bytes = 0 THEN 0 ELSE length(bin(size_bytes)) END"""
    histogram = catalog.files.groupBy(*aliased_exprs(size_class=size_class)).agg(
        *aliased_exprs(files="count(*)", total_bytes="sum(greatest(size_bytes, 0))")
    )
    # There are at most 66 size classes, so an unpartitioned window is safe.
    return histogram.selectExpr(
        "*",
        "sum(files) OVER (ORDER BY size_class) AS cumulative_files",
        "sum(total_bytes) OVER (ORDER BY size_class) AS cumulative_bytes",
    )


def file_sequence_gaps(catalog: Catalog) -> DataFrame:
    """Return the ranges of missing numbers in each file sequence.

    A sequence is a fileset's file names that differ only in the number before the last dot. Gaps are detected
    within blocks of numbers and then across block boundaries, so no single task sorts an entire sequence.
    """
    key_cols = ["fileset_id", "prefix", "suffix"]
    frames = (
        get_fileset_files(catalog)
        .filter("contains(name, '.')")
        .selectExpr(
            "fileset_id",
            "substring_index(name, '.', -1) AS suffix",
            "left(name, length(name) - length(suffix) - 1) AS stem",
            "trim(TRAILING '0123456789' FROM stem) AS prefix",
            "substring(stem, length(prefix) + 1) AS digits",
        )
        .filter(f"length(digits) BETWEEN 1 AND {_MAX_FRAME_DIGITS}")
        .selectExpr(*key_cols, "CAST(digits AS BIGINT) AS number")
    )
    blocks = frames.groupBy(
        *key_cols, *aliased_exprs(block=f"shiftright(number, {_FRAME_BLOCK_BITS})")
    ).agg(*aliased_exprs(numbers="sort_array(collect_set(number))"))
    intra_block_pairs = blocks.selectExpr(
        *key_cols,
        "inline(transform(numbers, (n, i) -> (get(numbers, i - 1) AS low, n AS high)))",
    )
    boundary_pairs = blocks.selectExpr(
        *key_cols,
        f"lag(array_max(numbers)) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY block) AS low",
        "array_min(numbers) AS high",
    )
    gaps = intra_block_pairs.union(boundary_pairs).filter("high - low > 1")
    return filter_existing_filesets(gaps, catalog).selectExpr(
        *key_cols,
        "low + 1 AS gap_start",
        "high - 1 AS gap_end",
        "high - low - 1 AS missing",
    )


def audit_file_sample(catalog: Catalog, num_points: int) -> DataFrame:
    """Return a deterministic systematic sample of files, with probability proportional to size (PPS).

    Files are ordered by id and their cumulative byte range is split into `num_points` equal intervals.
    A file is selected once for each interval midpoint that falls in its byte range.
    """

    def count_points_before(offset_col: str) -> str:
        return f"(CAST({offset_col} AS DECIMAL(19, 0)) * {2 * num_points:d} + overall_bytes - 1) DIV overall_bytes DIV 2"

    # Exact division is slow, so a floating-point prefilter with a wide margin discards nearly all files first.
    candidate_filter = f"""floor(running_bytes / overall_bytes * {num_points:d} + 0.501D)
                      > floor((running_bytes - size_bytes) / overall_bytes * {num_points:d} + 0.499D)"""
    sizes = catalog.files.filter("size_bytes > 0").drop("name")
    sampled_files = (
        with_running_totals(sizes, [], ["originalfile_id"], bytes="size_bytes")
        .filter(candidate_filter)
        .selectExpr(
            "originalfile_id",
            "running_bytes - size_bytes AS start_byte",
            f"CAST({count_points_before('running_bytes')} - {count_points_before('start_byte')} AS INT) AS marks",
        )
        .filter("marks > 0")
    )
    # The sample has at most `num_points` rows, so it can be broadcast.
    return catalog.files.join(broadcast(sampled_files), "originalfile_id")
