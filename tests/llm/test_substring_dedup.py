import random

import numpy as np
import pytest

from stowledger.llm import substring_dedup
from stowledger.llm.arrays import RollingHash
from tests.llm.brute_force import sha256_hex, windows, remove_repeated_windows
from tests.llm.support import documents
from tests.support.compare import collect_sorted_rows


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    base = 0x9E3779B97F4A7C15
    values = [random.Random(seed).getrandbits(64) for seed in range(30)]
    expected = [
        sum(v * base ** (7 - i) for i, v in enumerate(window)) % 2**64
        for window in windows(values, 7)
    ]
    assert (
        RollingHash(base).windows(np.array(values, np.uint64), 7).tolist() == expected
    )


@pytest.mark.parametrize("window, passes", [(1, 1), (7, 3)])
def test_dedup_matches_brute_force_with_small_blocks_and_batches(
    spark, configured, monkeypatch, window, passes
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 300)
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 20)
    rng = random.Random(window)
    docs = [
        (doc_id, " ".join(rng.choices("aAb", k=rng.randrange(60))))
        for doc_id in range(-40, 40)
    ]
    actual = [
        (
            doc_id,
            word_count,
            sum(span["end"] - span["start"] for span in spans),
            sha256_hex(" ".join(kept_text.split())),
        )
        for doc_id, word_count, spans, kept_text in collect_sorted_rows(
            substring_dedup.remove_repeated_windows(
                documents(spark, docs), window, passes
            )
        )
    ]
    assert actual == remove_repeated_windows(docs, window)


def test_merges_windows_into_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs_df = documents(
        spark, [(2, "x\na b c d e f\ny  b c d z"), (1, "a b c - d e f - b c d")]
    )
    assert collect_sorted_rows(
        substring_dedup.remove_repeated_windows(docs_df, window=3)
    ) == [
        (1, 11, [], "a b c - d e f - b c d"),
        (2, 12, [{"start": 1, "end": 7}, {"start": 8, "end": 11}], "x\ny  z"),
    ]
