"""Tests for building file lists in blocks of adjacent IDs."""

import random

from pyspark.sql import functions as F

from stowledger.inventory.rollups import file_rollup
from stowledger.operators import blocks, joins
from tests.support.compare import assert_same_result, create_df
from tests.support.work import generate_incompressible_text, measure_shuffle_bytes


def test_paths_are_shuffled_only_twice(spark, catalog_with, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    catalog = catalog_with(
        filesetentry=[
            (n // 5, n, generate_incompressible_text(n, 2000)) for n in range(500)
        ],
        originalfile=[(n, "a", 1) for n in range(500)],
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: file_rollup(catalog).collect())
        < 2.5 * 500 * 2000
    )


def test_resolve_links_distributes_skewed_key_and_matches_plain_join(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    monkeypatch.setattr(blocks, "LINKS_PER_LANE", 100)
    rng = random.Random(0)
    ids = [None, -(2**63), -1, 0, 7, 2**14, 2**63 - 1]
    edge_case_rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([*ids, 99]),
            rng.choice([None, "", "é", "z"]),
        )
        for _ in range(80)
    ]
    links_df = create_df(
        spark,
        edge_case_rows + [(n, 7, None) for n in range(1000)],
        "key BIGINT, id BIGINT, path STRING",
    )
    targets_df = create_df(
        spark,
        [(n, str(n)) for n in ids] + [(0, "0"), (-1, None), (5, "unused")],
        "id BIGINT, name STRING",
    )

    resolved_df = blocks.resolve_links(links_df, targets_df, "key", "id", least="path")
    expected_df = (
        links_df.groupBy("key", "id")
        .agg(F.min("path").alias("path"))
        .join(targets_df, "id")
    )
    assert_same_result(
        resolved_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
    assert (
        max(
            row["count"]
            for row in resolved_df.groupBy(blocks.PARTITION_KEY_COLUMN)
            .count()
            .collect()
        )
        < 200
    )
