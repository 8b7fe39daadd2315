"""Predict fileset deletion risk from past deletions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stowledger.functions.columns import aliased_exprs
from stowledger.sources.scratch import checkpoint

# Folder names that indicate temporary work, and image formats meant for display rather than analysis.
SCRATCH_FOLDERS = ("tmp", "temp", "test", "tests", "scratch", "trash")
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "bmp")

# To avoid target leakage, no feature reads `deleted_at` or `last_seen_at`.
FEATURES = {
    "from_scratch_folder": rf"source_files RLIKE r'[/\\\x22](?i:{'|'.join(SCRATCH_FOLDERS)})[/\\]'",
    "has_pictures": rf"source_files RLIKE r'\.(?i:{'|'.join(IMAGE_EXTENSIONS)})\x22'",
    "in_no_dataset": "NOT contains(locations, 'dataset_id')",
    "in_no_project": r"NOT locations RLIKE r'\x22project_id\x22\s*:\s*-?[0-9]'",
    "has_no_images": "image_count = 0",
    "uncontained_share": "least(greatest(try_divide(uncontained_image_count, image_count), 0), 1)",
    "log_bytes": "log1p(greatest(total_bytes, 0))",
    "log_files": "log1p(greatest(source_file_count, 0))",
}


def deletion_risk(inventory: DataFrame, held_out: Column) -> DataFrame:
    """Predict each inventory row's deletion `risk` with a logistic regression trained on the rows not `held_out`."""
    features_sql = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0)" for feature in FEATURES.values()
    )
    examples = checkpoint(
        inventory.select(
            "fileset_id",
            *aliased_exprs(deleted="deleted_at IS NOT NULL"),
            held_out.alias("held_out"),
            array_to_vector(expr(f"array({features_sql})")).alias("features"),
        )
    )
    training = examples.filter("NOT held_out").selectExpr(
        "features", "CAST(deleted AS DOUBLE) AS label"
    )
    n_training, n_deleted = training.agg(
        *aliased_exprs(examples="count(*)", deletions="count_if(label = 1)")
    ).first()
    if n_deleted in (0, n_training):
        # A classifier needs both classes, so fall back to the Laplace-smoothed deletion rate.
        return examples.drop("features").withColumn(
            "risk", lit((n_deleted + 1) / (n_training + 2))
        )

    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)
    risk = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        "fileset_id", "deleted", "held_out", risk.alias("risk")
    )
