"""Cluster imports into typical profiles, such as single large files, frame series and plates."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from stowledger.functions.columns import aliased_exprs
from stowledger.inventory.rollups import sized_filesets
from stowledger.session import run_concurrently
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

MEASURES = ("total_bytes", "source_file_count", "image_count")

_FEATURE_EXPRS = [f"log1p(greatest({measure}, 0))" for measure in MEASURES]
_CENTROID_EXPR = f"array({', '.join(f'avg({feature})' for feature in _FEATURE_EXPRS)})"
_SEEDS = (1, 2, 3)
_CONVERGENCE_RATIO = 0.98

Centroids = Sequence[Sequence[float]]


def fileset_profile_clusters(catalog: Catalog, n_clusters: int) -> DataFrame:
    """Assign each fileset a `cluster` using k-means on its log-scaled byte, file and image counts.

    Identical points are deduplicated and weighted by their count. K-means runs with several seeds, and the
    lowest-cost model is used. There are fewer than `n_clusters` clusters only if there are fewer distinct points.
    """
    image_counts = catalog.images.groupBy("fileset_id").agg(
        *aliased_exprs(image_count="count(*)")
    )
    fileset_totals = (
        sized_filesets(catalog)
        .join(image_counts, "fileset_id", "left")
        .fillna(0, ["image_count"])
    )
    filesets = checkpoint(fileset_totals.select("fileset_id", *MEASURES))
    points = checkpoint(
        filesets.groupBy(*aliased_exprs(point=f"array({', '.join(_FEATURE_EXPRS)})"))
        .agg(*aliased_exprs(weight="count(*)"))
        .select(array_to_vector(col("point")).alias("features"), "weight")
    )
    # Spark's k-means fails when all points are identical, so assign a single cluster directly.
    if points.offset(1).isEmpty():
        return filesets.withColumn("cluster", lit(0))

    estimators = [
        KMeans(k=n_clusters, seed=seed, weightCol="weight", maxIter=30)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        filesets.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return filesets.withColumn(
        "cluster",
        _nearest_cluster(_run_lloyd_iterations(filesets, best_model.clusterCenters())),
    )


def _run_lloyd_iterations(filesets: DataFrame, centroids: Centroids) -> Centroids:
    """Run Lloyd's algorithm until another centroid update would leave nearly all assignments unchanged."""
    while True:
        means = dict(
            filesets.groupBy(_nearest_cluster(centroids))
            .agg(expr(_CENTROID_EXPR))
            .collect()
        )
        new_centroids = [
            means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
        unchanged_ratio = filesets.agg(
            avg(
                (_nearest_cluster(centroids) == _nearest_cluster(new_centroids)).cast(
                    "int"
                )
            )
        ).first()[0]
        if unchanged_ratio >= _CONVERGENCE_RATIO:
            return centroids
        centroids = new_centroids


def _nearest_cluster(centroids: Centroids) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - {float(value)}D, 2)"
            for feature, value in zip(_FEATURE_EXPRS, centroid)
        )

    candidates = (
        f"({squared_distance_sql(centroid)} AS distance, {cluster} AS cluster)"
        for cluster, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)})).cluster")
