"""Detect imports whose size is an outlier for their file format."""

from pyspark.sql import DataFrame

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import extension
from stowledger.inventory.rollups import get_fileset_files
from stowledger.operators.joins import lookup
from stowledger.operators.ordered import compute_lower_medians
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# The median absolute deviation (MAD) of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def unusual_filesets(catalog: Catalog, threshold: float) -> DataFrame:
    """Return filesets whose absolute modified z-score of log bytes (Iglewicz and Hoaglin) exceeds the threshold.

    Filesets are grouped by the extension of their largest file. The score uses the median and MAD because,
    unlike means, they are robust to outliers. Both are computed exactly.
    """
    filesets = checkpoint(
        get_fileset_files(catalog)
        .groupBy("fileset_id")
        .agg(
            *aliased_exprs(
                total_bytes="sum(size_bytes)",
                largest="max_by(name, struct(size_bytes, ~originalfile_id))",
            )
        )
        .filter("total_bytes > 0")
        .join(catalog.filesets, "fileset_id", "left_semi")
        .select("fileset_id", extension("largest").alias("extension"), "total_bytes")
    )
    log_deviation = "(ln(total_bytes) - ln(median_bytes))"
    medians = checkpoint(
        compute_lower_medians(filesets, ["extension"], "total_bytes", "median_bytes")
    )
    abs_deviations = lookup(filesets, medians, "extension").selectExpr(
        "extension", f"abs({log_deviation}) AS distance"
    )
    mad_by_extension = compute_lower_medians(
        abs_deviations, ["extension"], "distance", "deviation"
    ).filter("deviation > 0")
    return (
        lookup(filesets, mad_by_extension.join(medians, "extension"), "extension")
        .selectExpr(
            "fileset_id",
            "extension",
            "total_bytes",
            "median_bytes",
            f"try_divide({_MAD_SCALE_FACTOR}D * {log_deviation}, deviation) AS score",
        )
        .filter(f"abs(score) > {float(threshold)}D")
    )
