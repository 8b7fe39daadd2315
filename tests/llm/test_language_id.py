from dataclasses import astuple
from zlib import crc32

import numpy as np
import pytest

from stowledger.llm import queries
from stowledger.llm.byte_network import WINDOW_BYTES, ByteNetwork, train
from stowledger.llm.language_id import identify_languages, train_language_classifier
from tests.llm.support import documents, generate_text, read_stored_rows, write_corpus
from tests.support.compare import create_df, collect_sorted_rows

# Map the generated text to Greek letters to get a second synthetic language.
LATIN_TO_GREEK = str.maketrans("bcdfghjkmnpqrvwxzé", "αβγδεζηθικλμνξοπρσ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 257, (6, WINDOW_BYTES))
    labels = np.arange(6) % 3
    parameters = [
        values.astype(float) for values in astuple(train(windows, labels, steps=1))
    ]

    def compute_loss() -> float:
        return -np.log(
            ByteNetwork(*parameters).probabilities(windows)[np.arange(6), labels]
        ).mean()

    for values, gradient in zip(
        parameters, astuple(ByteNetwork(*parameters).gradients(windows, labels))
    ):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        values[max_grad_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[max_grad_index], rel=1e-3
        )


def test_held_out_accuracy(spark, sample_data):
    data_dir = sample_data("sf0.01")
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    results = collect_sorted_rows(queries.language_identification(spark, data_dir))
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 4 == 2) and 0 <= score <= 1
        for doc_id, held_out, _, score in results
    )
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in results
                if held_out
            ]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_and_requires_letters(spark):
    rows = [(generate_text(seed, 30), "xx") for seed in range(90)] + [
        (generate_text(1, 300).translate(LATIN_TO_GREEK), "yy"),
        ("12", "zz"),
    ]
    classifier = train_language_classifier(
        create_df(spark, rows, "text STRING, lang STRING"), max_texts=20, steps=60
    )
    docs_df = documents(
        spark,
        enumerate(
            [
                f"{generate_text(7, 2000)} {generate_text(8, 3000).translate(LATIN_TO_GREEK)}",
                "bcd",
                "12 + 3 😀",
                None,
            ]
        ),
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, classifier))
    assert classifier.languages == ("xx", "yy") and [row[1] for row in predictions] == [
        "yy",
        "xx",
        "und",
        "und",
    ]
    assert 0.6 < predictions[0][2] < 0.8 and predictions[2][2] == 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (n, generate_text(n, 9), "xx" if crc32(b"%d" % n) % 4 == 2 else None, "web")
        for n in range(20)
    ]
    predictions_df = queries.language_identification(
        spark, write_corpus(tmp_path, docs, [], [])
    )
    assert (
        collect_sorted_rows(predictions_df.select("lang_pred", "score"))
        == [("und", 0.0)] * 20
    )
