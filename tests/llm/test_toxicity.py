"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import random
from zlib import crc32

import pytest

from stowledger.llm import queries
from stowledger.llm.lexicon import (
    STARTER_LEXICON,
    Lexicon,
    Matcher,
    normalize_and_tokenize,
)
from stowledger.llm.toxicity import train_lexicon, toxicity_scores
from tests.llm.support import documents, generate_text, read_stored_rows, write_corpus
from tests.support.compare import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "\u0456d\u0456\u043et",
        "ｉｄｉｏｔ",
        "id\u200bi\xadot",
        "i\u0336d\u0336iot",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_and_tokenize(f"({disguise}!)") == normalize_and_tokenize("idiot")


def test_tokenizer_drops_numbers_and_preserves_accents():
    assert normalize_and_tokenize("a$$ 455 año, 1.50 ano") == ["ass", "año", "ano"]


@pytest.mark.parametrize(
    "text, hits",
    [
        ("trash trash, TRASH", [0, 0, 0]),
        ("trashy white-trashed", []),
        ("idiotic idiots and the antiidiot", [1, 1]),
        ("shut\n  up", [2]),
        ("the trash can is trash", [0]),
        ("trash cans, idiot-proof idiot", [1]),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, hits):
    assert (
        Matcher(["trash", "idiot*", "shut up"], ["trash can*", "idiot proof"]).hits(
            normalize_and_tokenize(text)
        )
        == hits
    )


def test_weights_are_normalized_by_document_length(spark):
    docs_df = documents(
        spark,
        [
            (1, f"zork {generate_text(1, 79)}"),
            (2, f"zork {generate_text(1, 379)}"),
            (3, generate_text(1, 9)),
            (4, None),
        ],
    )
    scores = dict(
        collect_sorted_rows(
            toxicity_scores(docs_df, Lexicon({"zork": 4.0})).select("doc_id", "score")
        )
    )
    assert scores == pytest.approx({1: 0.5, 2: 0.1192, 3: 0.018, 4: 0.018}, abs=1e-4)
    assert toxicity_scores(docs_df, Lexicon({})).filter("n_hits = 0").count() == 4


def test_training_learns_new_terms_without_overfitting_to_duplicates(spark):
    def generate_toxic_text(seed: int) -> str:
        words = generate_text(seed, 60).split()
        words[5::25] = random.Random(seed).choices(["zorkel", "blargh"], k=3)
        return " ".join(words)

    texts = (
        [generate_toxic_text(seed) for seed in range(30)]
        + [generate_toxic_text(0)] * 70
        + [generate_text(s, 60) for s in range(99, 199)]
    )
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id in range(200)] + [(0, 0)],
        "doc_id INT, toxic INT",
    )
    lexicon = train_lexicon(
        documents(spark, enumerate(texts)), labels_df, max_examples=120
    )
    assert set(lexicon.weights) - set(STARTER_LEXICON.weights) == {
        "zorkei",
        "zorke*",
        "biargh",
        "biarg*",
    }
    unseen_df = documents(
        spark,
        [(1, generate_toxic_text(500).replace("o", "0")), (2, generate_text(0, 60))],
    )
    assert collect_sorted_rows(
        toxicity_scores(unseen_df, lexicon).selectExpr("doc_id", "score >= 0.5")
    ) == [(1, True), (2, False)]


def test_held_out_precision_and_recall(spark, sample_data):
    data_dir = sample_data("sf0.1")
    results = {
        row[0]: row[1:4]
        for row in collect_sorted_rows(queries.toxicity_screening(spark, data_dir))
    }
    for doc_id, (held_out, score, predicted) in results.items():
        assert (
            held_out == (crc32(b"%d" % doc_id) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, results[doc_id][2]) for doc_id, toxic in labels if results[doc_id][0]
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (doc_id, f"{generate_text(doc_id, 5)} {'zorkel' * (doc_id % 2)}", "xx", "web")
        for doc_id in range(200)
    ]
    labels = [
        (doc_id, doc_id % 2) for doc_id in range(200) if crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert (
        queries.train_toxicity_lexicon(spark, write_corpus(tmp_path, docs, [], labels))
        == STARTER_LEXICON
    )
