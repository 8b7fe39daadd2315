"""Tests for model accuracy on held-out data, absence of data leakage, and edge cases."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from stowledger.inventory.store import read_inventory
from stowledger.models.deletion import deletion_risk
from stowledger.models.sizes import missing_size_estimates
from stowledger.models.suggestions import dataset_suggestions
from stowledger.plans import models
from stowledger.plans.index import load_reference_sql
from stowledger.sources.catalog import Catalog
from tests.support.compare import assert_same_result, collect_sorted_rows, run_sql
from tests.support.tables import NOW, inventory_row


def test_deletion_risk_meets_min_auc_on_held_out_rows(spark, sample_data):
    scored = models.deletion_risk(spark, sample_data("sf0.1")).toArrow().to_pandas()
    assert (
        scored.risk.between(0, 1).all()
        and (scored.held_out == (scored.fileset_id % 5 == 0)).all()
    )
    test_set = scored[scored.held_out]
    n_pos = test_set.deleted.sum()
    n_neg = (~test_set.deleted).sum()
    auc = (test_set.risk.rank()[test_set.deleted].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.63


def test_deletion_risk_ignores_held_out_labels_and_last_seen_at(spark, messy_data):
    inventory_df = read_inventory(spark, messy_data)
    held_out = expr("fileset_id % 5 = 0")
    perturbed_df = inventory_df.withColumns(
        {
            "deleted_at": when(~held_out, col("deleted_at")),
            "last_seen_at": col("deleted_at"),
        }
    )
    first, second = (
        deletion_risk(df, held_out).drop("deleted").toArrow()
        for df in (inventory_df, perturbed_df)
    )
    assert first.num_rows == inventory_df.count() and first["risk"].null_count == 0
    assert_same_result(first, second)


@pytest.mark.parametrize("deleted_at", [None, NOW])
def test_deletion_risk_with_single_class(spark, data_with, deleted_at):
    data_dir = data_with(
        fileset_inventory=[inventory_row(i, deleted_at=deleted_at) for i in range(10)]
    )
    assert {
        row[-1] for row in collect_sorted_rows(models.deletion_risk(spark, data_dir))
    } == {0.9 if deleted_at else 0.1}


def test_size_estimates_halve_median_baseline_error(spark, sample_data):
    data_dir = sample_data("sf0.01")
    estimates = models.missing_size_estimates(spark, data_dir).toArrow().to_pandas()
    targets = run_sql(load_reference_sql("size_estimate_targets"), data_dir).to_pandas()
    test_set = estimates.merge(targets).query("role == 'held_out'")
    errors = (
        np.log(
            test_set[["estimated_bytes", "median_size"]].div(test_set["size"], axis=0)
        )
        .abs()
        .mean()
    )
    assert len(test_set) >= 1000 and errors.estimated_bytes <= errors.median_size / 2


def test_size_estimates_cover_all_targets_without_label_leakage(spark, messy_data):
    catalog = Catalog.from_folder(spark, messy_data)
    held_out = expr("originalfile_id % 10 = 0")
    estimates = missing_size_estimates(catalog, held_out).toArrow()
    targets = run_sql(load_reference_sql("size_estimate_targets"), messy_data).select(
        ["originalfile_id", "role"]
    )
    assert [row[:2] for row in collect_sorted_rows(estimates)] == collect_sorted_rows(
        targets
    )
    assert all(0 < row[2] < math.inf for row in collect_sorted_rows(estimates))
    perturbed_df = catalog.files.withColumn(
        "size_bytes", col("size_bytes") * when(held_out, 7).otherwise(1)
    )
    assert_same_result(
        missing_size_estimates(
            catalog.replacing(originalfile=perturbed_df), held_out
        ).toArrow(),
        estimates,
    )


def test_size_estimate_without_training_data(spark, data_with):
    data_dir = data_with(originalfile=[(1, None, None)])
    assert collect_sorted_rows(models.missing_size_estimates(spark, data_dir)) == [
        (1, "missing", 1.0)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_profile_clusters_are_compact_and_converged(spark, sample_data, scale):
    actual = collect_sorted_rows(
        models.fileset_profile_clusters(spark, sample_data(scale))
    )
    snapshot = run_sql(load_reference_sql("fileset_snapshot"), sample_data(scale))
    features = snapshot.select(
        ["fileset_id", "total_bytes", "source_file_count", "image_count"]
    )
    assert [row[:4] for row in actual] == collect_sorted_rows(features)
    points = np.log1p(np.maximum([row[1:4] for row in actual], 0))
    clusters = np.array([row[4] for row in actual])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 8


def test_profile_clusters_separate_eight_close_groups(spark, data_with):
    data_dir = data_with(
        fileset=[(i, None, None, None) for i in range(800)],
        filesetentry=[(i, i, None) for i in range(800)],
        originalfile=[(i, None, 10**9 + 10**6 * (i % 8) + i) for i in range(800)],
    )
    actual = collect_sorted_rows(models.fileset_profile_clusters(spark, data_dir))
    assert (
        len({row[-1] for row in actual})
        == len({(row[0] % 8, row[-1]) for row in actual})
        == 8
    )


def test_identical_points_form_one_profile_cluster(spark, data_with):
    data_dir = data_with(fileset=[(i, None, None, None) for i in range(3)])
    assert (
        len(
            {
                row[-1]
                for row in collect_sorted_rows(
                    models.fileset_profile_clusters(spark, data_dir)
                )
            }
        )
        == 1
    )


def test_suggestions_meet_min_accuracy_on_held_out_filesets(spark, sample_data):
    labels = {
        row[:2]
        for row in collect_sorted_rows(
            run_sql(load_reference_sql("fileset_datasets"), sample_data("sf0.01"))
        )
    }
    suggestions = collect_sorted_rows(
        models.dataset_suggestions(spark, sample_data("sf0.01"))
    )
    hits = [
        (fileset, dataset) in labels
        for fileset, role, dataset in suggestions
        if role == "held_out"
    ]
    assert len(hits) >= 100 and np.mean(hits) >= 0.7


def test_suggestions_cover_all_targets_without_label_leakage(spark, messy_data):
    catalog = Catalog.from_folder(spark, messy_data)
    held_out = expr("fileset_id % 10 = 0")
    ids_with_images = {
        row[0]
        for row in collect_sorted_rows(
            catalog.filesets.join(catalog.images, "fileset_id")
        )
    }
    labels = [
        row[:2]
        for row in collect_sorted_rows(
            run_sql(load_reference_sql("fileset_datasets"), messy_data)
        )
        if row[0] in ids_with_images
    ]
    expected_roles = {
        fileset: "unfiled" for fileset in ids_with_images - set(dict(labels))
    }
    expected_roles |= {
        fileset: "held_out" for fileset, _ in labels if fileset % 10 == 0
    }

    suggestions = collect_sorted_rows(dataset_suggestions(catalog, held_out))
    assert [row[:2] for row in suggestions] == sorted(expected_roles.items())
    assert {row[2] for row in suggestions} <= {
        dataset for fileset, dataset in labels if fileset % 10
    }

    perturbed_dataset_id = when(held_out, labels[0][1]).otherwise(col("dataset_id"))
    links_df = catalog.image_links.join(catalog.datasets, "dataset_id").join(
        catalog.images, "image_id"
    )
    perturbed_catalog = catalog.replacing(
        datasetimagelink=links_df.withColumn("dataset_id", perturbed_dataset_id)
    )
    assert (
        collect_sorted_rows(dataset_suggestions(perturbed_catalog, held_out))
        == suggestions
    )


def test_suggestion_is_null_without_training_data(spark, data_with):
    data_dir = data_with(fileset=[(1, None, None, None)], image=[(1, 1)])
    assert collect_sorted_rows(models.dataset_suggestions(spark, data_dir)) == [
        (1, "unfiled", None)
    ]


def test_declining_forecast_is_clamped_at_zero(spark, data_with):
    data_dir = data_with(
        fileset=[(month, 1, 5, month) for month in (1, 2, 3)],
        audit_event=[(month, datetime(2024, month, 15)) for month in (1, 2, 3)],
        filesetentry=[(month, month, None) for month in (1, 2, 3)],
        originalfile=[(1, "a", 70), (2, "b", 50), (3, "c", 30)],
    )
    forecast = collect_sorted_rows(
        models.storage_growth_forecast(spark, data_dir, months=2)
    )
    assert [(row[1].month, *row[2:]) for row in forecast] == [
        (4, -20, 10, 160),
        (5, -20, 0, 160),
    ]
