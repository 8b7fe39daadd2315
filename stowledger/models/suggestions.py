"""Suggest datasets for unassigned imports, based on the datasets of similar imports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

from stowledger.functions.columns import aliased_exprs
from stowledger.functions.paths import ancestors, directory, literal_directory
from stowledger.operators.joins import lookup
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint

# Time window sizes, in hours, within which an owner's imports are considered similar.
_TIME_SPANS = (1, 4, 24, 7 * 24, 60 * 24)
# Controls how quickly a feature's vote weight drops when its filesets are spread across several datasets.
_VOTE_EXPONENT = 3


def dataset_suggestions(catalog: Catalog, held_out: Column) -> DataFrame:
    """Suggest a `dataset_id` for each fileset with images but no dataset, and for assigned ones that are `held_out`.

    A fileset's features are its client directories at every depth, its owner combined with time windows,
    its owner and its group. Each feature votes for the most common dataset among the training filesets
    with that feature, weighted by how strongly they agree. Filesets are never compared pairwise, so even
    a feature shared by a third of them costs only a count aggregation.
    """
    role = (
        when(expr("dataset_id IS NULL"), "unfiled")
        .when(held_out, "held_out")
        .otherwise("training")
    )
    filesets = checkpoint(
        catalog.filesets.join(catalog.events, "creation_id", "left")
        .join(_get_primary_datasets(catalog), "fileset_id")
        .withColumn("role", role)
    )
    features = _extract_features(catalog, filesets)
    feature_votes = (
        features.filter("role = 'training'")
        .groupBy("clue", "dataset_id")
        .agg(*aliased_exprs(filesets="count(*)"))
        .groupBy("clue")
        .agg(
            *aliased_exprs(
                dataset_id="min_by(dataset_id, struct(-filesets, dataset_id))",
                vote=f"CAST(1e9 * pow(max(filesets) / (sum(filesets) + 0.5D), {_VOTE_EXPONENT}) AS BIGINT)",
            )
        )
    )
    return (
        lookup(
            features.filter("role <> 'training'").drop("dataset_id"),
            feature_votes,
            "clue",
            "left",
        )
        .groupBy("fileset_id", "role", "dataset_id")
        .agg(*aliased_exprs(votes="sum(vote)"))
        .groupBy("fileset_id", "role")
        .agg(
            *aliased_exprs(dataset_id="max_by(dataset_id, struct(votes, ~dataset_id))")
        )
    )


def _get_primary_datasets(catalog: Catalog) -> DataFrame:
    """For each fileset id with images, return the existing dataset containing the most, or null if there is none."""
    links = lookup(
        catalog.image_links, catalog.datasets, "dataset_id", "left_semi"
    ).distinct()
    linked_images = links.join(catalog.images, "image_id").select(
        "fileset_id", "dataset_id"
    )
    return (
        linked_images.unionByName(
            catalog.images.select("fileset_id"), allowMissingColumns=True
        )
        .groupBy("fileset_id", "dataset_id")
        .agg(*aliased_exprs(images="count(dataset_id)"))
        .groupBy("fileset_id")
        .agg(
            *aliased_exprs(dataset_id="max_by(dataset_id, struct(images, dataset_id))")
        )
    )


def _extract_features(catalog: Catalog, filesets: DataFrame) -> DataFrame:
    """Return one row per fileset and hashed feature (`clue`). A constant feature ensures every fileset gets a vote."""
    epoch_hours = "(unix_date(CAST(imported_at AS DATE)) * 24 + hour(imported_at) + minute(imported_at) / 60)"
    # Use two windows per span, offset by half a span, so an import session split by one boundary fits in the other.
    time_features = [
        f"IF(imported_at IS NULL, NULL, xxhash64('time', owner_id, {span}, {shift}, floor({epoch_hours} / {span} + {shift})))"
        for span in _TIME_SPANS
        for shift in (0.0, 0.5)
    ]
    base_features = [
        "xxhash64('owner', owner_id)",
        "xxhash64('group', group_id)",
        "xxhash64('any')",
    ]
    attribute_features = filesets.selectExpr(
        "fileset_id",
        "role",
        "dataset_id",
        f"explode(array_compact(array({', '.join(time_features + base_features)}))) AS clue",
    )
    folder_features = (
        catalog.entries.select(
            "fileset_id", literal_directory("client_path").alias("folder")
        )
        .distinct()
        .withColumn("folder", directory("folder"))
        .select("fileset_id", explode(ancestors("folder")).alias("folder"))
        .selectExpr("fileset_id", "xxhash64('folder', folder) AS clue")
        .distinct()
    )
    return attribute_features.unionByName(
        lookup(
            folder_features,
            filesets.select("fileset_id", "role", "dataset_id"),
            "fileset_id",
        )
    )
