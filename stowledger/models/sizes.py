"""Impute file sizes that are missing from the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import extension
from stowledger.inventory.rollups import get_fileset_file_pairs
from stowledger.operators.joins import lookup
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# Weight of the broader estimate at each shrinkage level, as a pseudo-count of files.
_FORMAT_PRIOR_WEIGHT = 1.0
_SAME_NAME_PRIOR_WEIGHT = 0.5
_SIBLING_PRIOR_WEIGHT = 0.05


def missing_size_estimates(catalog: Catalog, held_out: Column) -> DataFrame:
    """Return `estimated_bytes` for files with a null or negative size, and for `held_out` files with a positive one.

    The model is a hierarchy of mean log sizes, each shrunk towards the previous level: all files, files of
    the same format, files of the same name, and siblings (files of the same format in the same filesets).
    Frames in a series are nearly the same size, so even one sibling dominates the estimate.
    """
    role = when(expr("size_bytes IS NULL OR size_bytes < 0"), "missing").when(
        expr("size_bytes > 0") & held_out, "held_out"
    )
    files = checkpoint(
        catalog.files.select(
            "*", extension("name").alias("extension"), role.alias("role")
        ).selectExpr(
            "originalfile_id",
            "extension",
            "xxhash64(coalesce(name, CAST(originalfile_id AS STRING))) AS name",
            "role",
            "IF(role IS NULL AND size_bytes > 0, ln(size_bytes), NULL) AS log_size",
        )
    )
    training_files = files.filter("log_size IS NOT NULL")

    fileset_files = get_fileset_file_pairs(catalog).join(files, "originalfile_id")
    sibling_keys = ["fileset_id", "extension"]
    sibling_stats = (
        lookup(
            fileset_files.filter("role IS NOT NULL"),
            _aggregate_log_sizes(
                fileset_files.filter("log_size IS NOT NULL"), *sibling_keys
            ),
            sibling_keys,
        )
        .groupBy("originalfile_id")
        .agg(*aliased_exprs(examples="sum(examples)", log_sum="sum(log_sum)"))
    )

    global_mean = training_files.agg(expr("coalesce(avg(log_size), 0)")).scalar()
    estimates = files.filter("role IS NOT NULL").withColumn("estimate", global_mean)
    for key, level_stats, prior_weight in (
        (
            "extension",
            _aggregate_log_sizes(training_files, "extension"),
            _FORMAT_PRIOR_WEIGHT,
        ),
        ("name", _aggregate_log_sizes(training_files, "name"), _SAME_NAME_PRIOR_WEIGHT),
        ("originalfile_id", sibling_stats, _SIBLING_PRIOR_WEIGHT),
    ):
        smoothed_mean = expr(
            f"coalesce((log_sum + {prior_weight}D * estimate) / (examples + {prior_weight}D), estimate)"
        )
        estimates = (
            lookup(estimates, level_stats, key, "left")
            .withColumn("estimate", smoothed_mean)
            .drop("examples", "log_sum")
        )
    return estimates.selectExpr(
        "originalfile_id", "role", "exp(estimate) AS estimated_bytes"
    )


def _aggregate_log_sizes(training_files: DataFrame, *keys: str) -> DataFrame:
    return training_files.groupBy(*keys).agg(
        *aliased_exprs(examples="count(*)", log_sum="sum(log_size)")
    )
