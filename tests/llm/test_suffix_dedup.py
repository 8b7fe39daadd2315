import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowledger.llm import suffix_dedup
from stowledger.llm.burrows_wheeler import common_prefix_lengths, suffix_array
from tests.llm.brute_force import sha256_hex, remove_repeated_bytes
from tests.llm.support import documents, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.work import rows_by_operator

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 30, b"abc" * 9]), max_size=25
).map(b"".join)


def summary(spark, docs, **options) -> list[tuple]:
    result_df = suffix_dedup.remove_repeated_bytes(documents(spark, docs), **options)
    return [
        (
            doc_id,
            size,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            sha256_hex(kept_content),
        )
        for doc_id, size, spans, kept_content, _ in collect_sorted_rows(result_df)
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(st.one_of(st.binary(max_size=300), REPETITIVE_BYTES), st.integers(1, 300))
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data, limit)
    prefixes = [text[start : start + limit] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text) + 1)) and prefixes == sorted(
        prefixes
    )
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert common_prefix_lengths(data, suffixes, limit).tolist() == expected


@pytest.mark.parametrize("length, shard_bytes", [(1, 100), (13, 300), (17, 2**19)])
def test_dedup_matches_brute_force_on_small_alphabet(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_AT_ONCE", 37)
    rng = random.Random(length)
    docs = [
        (doc_id, "".join(rng.choices("abbé", k=rng.randrange(150))))
        for doc_id in range(80)
    ] + [(80, "xyz")]
    assert summary(
        spark, docs, min_length=length, shard_bytes=shard_bytes
    ) == remove_repeated_bytes(docs, length)


def test_passage_repeated_in_distinct_contexts_is_deduplicated_in_bounded_shards(
    spark, monkeypatch
):
    def search_with_size_check(
        data, copies, length, search=suffix_dedup.repeated_windows
    ):
        assert len(data) < 2 * 4000
        return search(data, copies, length)

    monkeypatch.setattr(suffix_dedup, "repeated_windows", search_with_size_check)
    shared_passages = [generate_text(1, 15), generate_text(2, 40)]
    docs = [
        (
            n,
            f"{generate_text(10 + n, 40)} {shared_passages[n % 2]} {generate_text(500 + n, 40)}",
        )
        for n in range(200)
    ]
    assert summary(spark, docs, shard_bytes=4000) == remove_repeated_bytes(docs)


def test_splitting_duplicate_chunks_avoids_join_explosion(spark):
    docs = [(n, generate_text(1, 100)) for n in range(300)]
    with rows_by_operator(spark) as row_counts:
        assert summary(spark, docs, shard_bytes=800) == remove_repeated_bytes(docs)
    window_count = sum(
        len(text.encode()) - suffix_dedup.MIN_LENGTH + 1 for _, text in docs
    )
    assert (
        max(row_count for operator, row_count in row_counts if "Join" in operator)
        < window_count / 10
    )


def test_matches_respect_document_boundaries_and_min_length(spark):
    docs_df = documents(
        spark,
        [(1, "..abc"), (2, "def,,"), (3, "abcdef"), (4, "<12345é>"), (5, "[12345è]")],
        partitions=1,
    )
    deduplicated_df = suffix_dedup.remove_repeated_bytes(docs_df, min_length=6).select(
        "doc_id", "kept_text"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "..abc"),
        (2, "def,,"),
        (3, "abcdef"),
        (4, "<�>"),
        (5, "[�]"),
    ]
