import random
from itertools import combinations

import pytest

from stowledger.llm import bk_trees, staging
from stowledger.llm.simhash import near_duplicates
from tests.llm.support import documents, generate_text
from tests.support.compare import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    "radius, shard_size, max_broadcast",
    [(2, 4096, 10**6), (2, 16, 0), (3, 40, 10**6), (0, 9, 0)],
)
def test_bk_tree_radius_search_matches_brute_force(
    spark, monkeypatch, radius, shard_size, max_broadcast
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", max_broadcast)
    monkeypatch.setattr(bk_trees, "NODES_AT_ONCE", 500)
    rng = random.Random(5)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(600):
        values.append(
            rng.choice(values[:30])
            ^ 1 << rng.randrange(64)
            ^ 1 << rng.randrange(64)
            ^ rng.getrandbits(1)
        )
    signed_values = sorted({value - 2**64 * (value >= 2**63) for value in values})
    expected = {
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }
    with staging.workspace(spark, "test") as materialize:
        pairs_df = bk_trees.find_pairs_within_radius(
            create_df(spark, zip(signed_values), "fingerprint BIGINT"),
            radius,
            materialize,
            shard_size,
        )
        assert {
            tuple(sorted(pair)) for pair in collect_sorted_rows(pairs_df)
        } == expected


def test_near_duplicates_are_clustered_with_original(spark):
    text = generate_text(1, 5000)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, f"{text} again"),
            (5, text.replace(" ", "\n")),
            (4, generate_text(2, 5000)),
        ],
    )
    clusters_df = near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    assert collect_sorted_rows(clusters_df) == [
        (2, 2, True),
        (3, 2, False),
        (4, 4, True),
        (5, 2, False),
    ]


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = near_duplicates(documents(spark, [(1, " Two\tWORDS ")]))
    assert fingerprints_df.filter("fingerprint = xxhash64('two words')").count() == 1
