import random

import pytest

from stowledger.llm import positional_index
from stowledger.llm.corpus import Corpus
from stowledger.llm.decontamination import contamination, contamination_from_index
from stowledger.llm.positional_index import PositionalIndex
from tests.llm.brute_force import windows
from tests.llm.support import documents
from tests.support.compare import create_df, collect_sorted_rows

RNG = random.Random(3)
DOCS = [
    (doc_id, " ".join(RNG.choices("aaaabbcde", k=RNG.randrange(40))))
    for doc_id in range(60)
]
PHRASES = [
    (item_id, " ".join(RNG.choices("aabcdez", k=RNG.randrange(7))))
    for item_id in range(25)
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "segments")
    PositionalIndex.build(
        Corpus.of(documents(spark, DOCS)).texts, path, segment_bytes=200
    )
    return PositionalIndex.load(spark, path)


def find_minimal_spans(
    words: list[str], query_terms: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_query(start: int, end: int) -> bool:
        remaining_words = iter(words[start:end])
        return all(term in remaining_words for term in query_terms)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(
            start + 1, min(start + len(query_terms) + slop, len(words)) + 1
        )
        if contains_query(start, end)
        and not contains_query(start + 1, end)
        and not contains_query(start, end - 1)
    ]


@pytest.mark.parametrize(
    "window, slop, block_bytes",
    [(None, 0, 60), (4, 0, 1000), (None, 2, 1000), (3, 5, 1000)],
)
def test_phrase_and_proximity_search_matches_full_scan(
    spark, monkeypatch, index, window, slop, block_bytes
):
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 50)
    expected = {
        (doc_id, item_id, *span)
        for doc_id, text in DOCS
        for item_id, phrase in PHRASES
        if (words := phrase.split())
        for query_terms in windows(words, min(window or len(words), len(words)))
        for span in find_minimal_spans(text.split(), query_terms, slop)
    }
    matches_df = index.search(
        create_df(spark, PHRASES, "item_id INT, text STRING"), window, slop, block_bytes
    )
    assert (
        set(collect_sorted_rows(matches_df)) == expected and index.segments.count() > 10
    )


def test_empty_benchmark_flags_no_documents(spark, index):
    result_df = contamination_from_index(
        index, create_df(spark, [], "item_id STRING, text STRING")
    )
    expected = [(doc_id, len(text.split()), 0, False) for doc_id, text in DOCS]
    assert (
        collect_sorted_rows(
            result_df.select("serial", "n_words", "n_hit", "contaminated")
        )
        == expected
    )


def test_slop_matches_phrase_with_inserted_words(spark):
    docs_df = documents(
        spark,
        [
            (1, "So, what is, in short, the capital of Peru?"),
            (2, "Peru of capital the is what"),
        ],
    )
    benchmark_df = create_df(
        spark,
        [("q1", "What is the capital of Peru"), (None, "so")],
        "item_id STRING, text STRING",
    )
    result_df = contamination(docs_df, benchmark_df, slop=2).select(
        "doc_id", "n_hit", "item_ids", "contaminated"
    )
    assert collect_sorted_rows(result_df) == [(1, 9, ["q1"], True), (2, 0, [], False)]
