"""Single-pass approximate aggregations using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import extension, literal_directory
from stowledger.sources.catalog import Catalog

# 2^15 registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
# A KLL sketch of this size has a normalized rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch that tracks m items overcounts by at most 3.5 / m of all rows.
_ITEMS_TRACKED_PER_SHARE = 16
_SKETCHES_MERGED_PER_TASK = 512


def distinct_file_sketches(catalog: Catalog) -> DataFrame:
    """Return the exact `entries` count and a HyperLogLog `sketch` of file ids per group and import year."""
    filesets = catalog.filesets.join(catalog.events, "creation_id", "left")
    return (
        catalog.entries.join(catalog.files, "originalfile_id", "left_semi")
        .join(filesets, "fileset_id")
        .groupBy("group_id", *aliased_exprs(import_year="year(imported_at)"))
        .agg(
            *aliased_exprs(
                entries="count(*)",
                sketch=f"hll_sketch_agg(originalfile_id, {_HLL_PRECISION})",
            )
        )
    )


def distinct_file_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct files per group and year, per group and in total by merging `distinct_file_sketches`."""
    measures = {
        "entries": "sum(entries)",
        "distinct_files": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    level_expr = "CASE grouping_id() WHEN 0 THEN 'group_year' WHEN 1 THEN 'group' ELSE 'total' END"
    estimates = sketches.rollup("group_id", "import_year").agg(
        *aliased_exprs(level=level_expr, **measures)
    )
    return estimates.select("level", "group_id", "import_year", *measures)


def file_size_quantiles(catalog: Catalog, percentiles: Sequence[int]) -> DataFrame:
    """Estimate file size percentiles per extension. Each is an actual file size, with a rank error of about 0.1%."""
    labels = ", ".join(map(str, percentiles))
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        catalog.files.filter("size_bytes >= 0")
        .groupBy(extension("name").alias("extension"))
        .agg(
            *aliased_exprs(
                files="count(*)",
                sketch=f"kll_sketch_agg_bigint(size_bytes, {_QUANTILE_SKETCH_SIZE})",
            )
        )
        .withColumn(
            "sizes", expr(f"kll_sketch_get_quantile_bigint(sketch, array({fractions}))")
        )
        .selectExpr("*", "posexplode(sizes) AS (index, size_bytes)")
        .selectExpr(
            "extension", f"array({labels})[index] AS percentile", "files", "size_bytes"
        )
    )


def frequent_client_directories(catalog: Catalog, one_in: int) -> DataFrame:
    """Find the directories with at least 1 / `one_in` of all entries. None below half that threshold is returned.

    Directory rows are not shuffled: each task builds a frequent-items sketch, and the sketches are merged
    in two stages. A sketch never undercounts, and overcounts by less than a quarter of the threshold.
    """
    max_items = _ITEMS_TRACKED_PER_SHARE * one_in
    merged = (
        catalog.entries.select(literal_directory("client_path").alias("directory"))
        .filter("directory <> ''")
        .selectExpr(
            "directory",
            f"spark_partition_id() DIV {_SKETCHES_MERGED_PER_TASK} AS shard",
        )
        .groupBy("shard")
        .agg(
            *aliased_exprs(
                entries="count(*)",
                sketch=f"approx_top_k_accumulate(directory, {max_items})",
            )
        )
        # Spark cannot combine zero sketches. Grouping by a constant key skips the aggregate on empty input.
        .groupBy(*aliased_exprs(everything="true"))
        .agg(
            *aliased_exprs(
                total_entries="sum(entries)",
                sketch=f"approx_top_k_combine(sketch, {max_items})",
            )
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (directory, entries)"
    )
    return merged.selectExpr(top_k_expr, "total_entries").filter(
        f"entries * {one_in:d} >= total_entries"
    )
