import random

import pytest

from stowledger.llm import queries
from stowledger.llm.license_templates import Template, standard_templates
from stowledger.llm.licenses import scan_licenses
from tests.llm.brute_force import bigrams, match_licenses
from tests.llm.support import documents, generate_text, read_stored_rows
from tests.support.compare import collect_sorted_rows

TEMPLATES = standard_templates()
LICENSE_BY_BIGRAMS = {
    bigrams(text): name for name, text in sorted(TEMPLATES, reverse=True)
}


def test_pruning_preserves_matches_for_noisy_license_texts(spark):
    rng, texts = random.Random(4), []
    # Synthetic test data: license texts with random word deletions and insertions.
    for seed, (_, license_text) in enumerate(
        TEMPLATES[:14] * 6 + rng.sample(TEMPLATES, 150)
    ):
        words = [
            word
            for word in license_text.split()
            for word in rng.choices([[word], [], [word, "x"]], [20, 1, 1])[0]
        ]
        texts.append(
            rng.choice(["\n", "\n\n", ". "]).join(
                [generate_text(seed, 9), " ".join(words), generate_text(seed, 5)]
            )
        )
    results = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))).select("doc_id", "matches")
    )
    expected = [match_licenses(text, LICENSE_BY_BIGRAMS) for text in texts]
    assert [
        [(match["license"], match["dice"]) for match in matches]
        for _, matches in results
    ] == expected
    assert 0.3 < sum(map(bool, expected)) / len(expected) < 0.9


def test_detects_comment_headers_and_distinguishes_similar_licenses(spark):
    header = "\n".join(f"# {line}" for line in TEMPLATES[0].text.strip().splitlines())
    texts = [
        f"# Copyright 2020 Nobody. ALL RIGHTS RESERVED.\n#\n{header}\n\nimport os",
        "Licenced under CC BY-NC 4.0",
        "Licensed under CC BY 4.0",
        "Released under the Frobnicate License, with all rights and duties reserved",
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "matches.license", "dice"
    )
    assert collect_sorted_rows(result_df) == [
        (0, ["Apache-2.0", "LicenseRef-All-Rights-Reserved"], 1.0),
        (1, ["CC-BY-NC-4.0"], 1.0),
        (2, ["CC-BY-4.0"], 1.0),
        (3, [], None),
    ]


@pytest.mark.parametrize(
    "templates, expected",
    [
        (
            [
                Template("B", "a b c d e f"),
                Template("A", "A B C D E F"),
                Template("C", None),
            ],
            "A",
        ),
        ([], None),
    ],
)
def test_custom_templates_tie_breaking_and_inclusive_threshold(
    spark, templates, expected
):
    result_df = scan_licenses(
        documents(spark, [(1, "a b c d e x"), (2, "a b c d x y")]), templates
    )
    assert collect_sorted_rows(result_df.select("doc_id", "license")) == [
        (1, expected),
        (2, None),
    ]


def test_license_scan_matches_brute_force(spark, sample_data):
    data_dir = sample_data("sf0.001")
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        matches = match_licenses(text, LICENSE_BY_BIGRAMS)
        expected.append(
            (doc_id, *(matches or [(None, None)])[0], ",".join(sorted(dict(matches))))
        )
    assert collect_sorted_rows(
        queries.license_scan(spark, data_dir)
    ) == expected and any(row[1] for row in expected)
