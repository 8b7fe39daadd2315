import random

import pytest
from pyspark.sql.functions import lit

from stowledger.llm import exact_dedup
from stowledger.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.brute_force import group_exact_duplicates
from tests.llm.support import documents
from tests.support.compare import create_df, collect_sorted_rows

RNG = random.Random(9)
DOCS = [
    (doc_id, RNG.choice(["common", f"text {RNG.randrange(900)}", None]))
    for doc_id in range(-1500, 1500)
]


@pytest.mark.parametrize(
    "keep, choose, entries_per_node", [("smallest", min, 40), ("largest", max, 200)]
)
def test_merges_runs_across_multiple_shuffles(
    spark, configured, monkeypatch, keep, choose, entries_per_node
):
    def merge_with_size_check(entries, keep, original_merge=exact_dedup._merged):
        assert len(entries) <= 250
        return original_merge(entries, keep)

    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_NODE", entries_per_node)
    monkeypatch.setattr(exact_dedup, "_merged", merge_with_size_check)
    assert collect_sorted_rows(
        exact_duplicates(documents(spark, DOCS), keep)
    ) == sorted(group_exact_duplicates(DOCS, choose))


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit("00" * 32))
    actual = collect_sorted_rows(
        exact_duplicates(documents(spark, DOCS)).drop("text_sha256")
    )
    assert actual == sorted(row[:4] for row in group_exact_duplicates(DOCS, min))


def test_raises_when_both_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit("00" * 32))
    monkeypatch.setattr(exact_dedup, "_witness", lambda text: lit("00" * 12))
    with pytest.raises(DigestCollision):
        exact_duplicates(documents(spark, [(1, "one"), (2, "two")]))


def test_detects_single_collision_among_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit("00" * 32))
    monkeypatch.setattr(exact_dedup, "_witness", lambda text: lit("00" * 12))
    with pytest.raises(DigestCollision):
        exact_duplicates(
            spark.range(5000).selectExpr(
                "id AS doc_id", "IF(id = 4321, 'Same', 'same') AS text"
            )
        )


def test_supports_string_ids(spark):
    docs_df = create_df(
        spark,
        [("b", "same"), ("a", "same"), ("c", "Same")],
        "doc_id STRING, text STRING",
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == [
        ("a", "same"),
        ("c", "Same"),
    ]
