"""Test every operator and pipeline stage on null IDs, duplicates, long text, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from stowledger.llm.decontamination import contamination
from stowledger.llm.exact_dedup import exact_duplicates
from stowledger.llm.language_id import identify_languages, train_language_classifier
from stowledger.llm.licenses import scan_licenses
from stowledger.llm.mixing import SCHEDULE_COLUMNS, Recipe, mixture_schedule
from stowledger.llm.personal_data import find_personal_data
from stowledger.llm.queries import read
from stowledger.llm.simhash import near_duplicates
from stowledger.llm.substring_dedup import remove_repeated_windows
from stowledger.llm.suffix_dedup import remove_repeated_bytes
from stowledger.llm.toxicity import toxicity_scores
from tests.llm.support import generate_text, write_corpus
from tests.support.compare import create_df

COPIED = generate_text(1, 40)
QUOTED = generate_text(2, 15)
# The insult and the email address are synthetic test data.
TOXIC_TEXT = "you stupid idiot"
LONG_TEXT = (
    f"{generate_text(3, 150_000)} {QUOTED} jo@example.org idiot\nAll rights reserved."
)
ROWS = [
    (1, COPIED, "xx", "web"),
    (1, COPIED, "xx", "web"),
    (1, QUOTED, "xx", "web"),
    (None, COPIED, None, None),
    (None, TOXIC_TEXT, "xx", None),
    (2, None, "xx", "web"),
    (3, "", None, "web"),
    (4, LONG_TEXT, "xx", "books"),
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """serial original origin score key keeper kept count lot block epoch weight n_tokens n_words fingerprint
              item_id start end value matches spans assessment toxic""".split()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        ROWS,
        [(None, None), (7, QUOTED), (7, QUOTED)],
        [(None, 1), (1, None), (2, 0)],
    )
    docs_df = create_df(
        spark, ROWS, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    ).repartition(3)
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
    operators = {
        "contamination": partial(
            contamination, benchmark=read(spark, data_dir, "benchmark")
        ),
        "scores": toxicity_scores,
        "near": near_duplicates,
        "schedule": partial(mixture_schedule, recipe=Recipe(target_entropy=0)),
        "personal": find_personal_data,
        "bytes": remove_repeated_bytes,
        "exact": exact_duplicates,
        "languages": lambda df: identify_languages(
            df, train_language_classifier(df, steps=3)
        ),
        "licenses": scan_licenses,
        "windows": remove_repeated_windows,
        **{name: partial(stage, spark, sf_dir=data_dir) for name, stage in STAGES},
    }

    def run_operator(name, df):
        return operators[name](df).toArrow()

    inputs = {"odd": docs_df, "none": docs_df.filter("false")}
    with ThreadPoolExecutor(5) as pool:
        futures = {
            (name, kind): pool.submit(run_operator, name, inputs[kind])
            for kind in inputs
            for name in operators
        }
        yield lambda name, kind="odd": futures[name, kind].result()


def to_row_multiset(table, *columns) -> Counter:
    return Counter(zip(*(table[column].to_pylist() for column in columns)))


@pytest.mark.parametrize(
    "name",
    [
        "contamination",
        "scores",
        "near",
        "personal",
        "bytes",
        "exact",
        "languages",
        "licenses",
        "windows",
    ],
)
def test_report_has_one_row_per_input_row(results, name):
    assert to_row_multiset(results(name), "doc_id") == Counter(
        (row[0],) for row in ROWS
    )
    assert "mine" not in results(name).slice(0, 1).to_pylist()[0].values()
    assert (results(name, "none").num_rows, results(name, "none").column_names) == (
        0,
        results(name).column_names,
    )


def test_contamination(results):
    row_counts = to_row_multiset(
        results("contamination"), "doc_id", "n_words", "n_hit", "contaminated"
    )
    assert (
        row_counts[1, 15, 15, True]
        == row_counts[2, 0, 0, False]
        == row_counts[4, 150_022, 15, False]
        == 1
    )
    assert row_counts[1, 40, 0, False] == 2


def test_toxicity(results):
    rows = results("scores").to_pylist()
    assert [(row["doc_id"], row["n_hits"]) for row in rows if row["score"] >= 0.5] == [
        (None, 2)
    ]
    assert [row["n_hits"] for row in rows if row["doc_id"] == 4] == [1]


def test_exact_duplicates(results):
    assert to_row_multiset(
        results("exact"), "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        + [(1, 1, 1, True), (None, None, 1, True), (4, 4, 1, True)]
    )


def test_near_duplicates(results):
    assert to_row_multiset(
        results("near"), "doc_id", "component_id", "kept"
    ) == to_row_multiset(results("exact"), "doc_id", "keep_id", "kept")


def test_repeated_bytes(results):
    expected = Counter(
        (doc_id, "" if text == COPIED else text or "") for doc_id, text, *_ in ROWS
    )
    assert to_row_multiset(results("bytes"), "doc_id", "kept_text") == expected


def test_repeated_windows(results):
    assert to_row_multiset(results("windows"), "doc_id", "kept_text") == Counter(
        [
            (1, COPIED),
            (1, ""),
            (1, QUOTED),
            (None, ""),
            (None, TOXIC_TEXT),
            (2, ""),
            (3, ""),
            (4, LONG_TEXT),
        ]
    )


def test_long_text_is_scanned_without_truncation(results):
    (span,) = (
        span for spans in results("personal")["spans"].to_pylist() for span in spans
    )
    assert LONG_TEXT[span["start"] : span["end"]] == "jo@example.org"
    assert to_row_multiset(results("licenses").drop_null(), "doc_id", "dice") == {
        (4, 1.0): 1
    }


def test_language_identification(results):
    expected = Counter((doc_id, "xx" if text else "und") for doc_id, text, *_ in ROWS)
    assert to_row_multiset(results("languages"), "doc_id", "lang_pred") == expected


def test_mixing(results):
    assert to_row_multiset(results("schedule"), "doc_id", "source") == Counter(
        (row[0], row[3]) for row in ROWS if row[1]
    )
    mixed = results("source_mixing")
    assert (
        mixed.column_names[-6:] == list(SCHEDULE_COLUMNS)
        and len(set(mixed.column_names)) == mixed.num_columns
    )
    assert (
        to_row_multiset(mixed, "text", "serial", "odd.name")[TOXIC_TEXT, "mine", "mine"]
        == 4
    )
    for name in ("schedule", "source_mixing"):
        assert (results(name, "none").num_rows, results(name, "none").column_names) == (
            0,
            results(name).column_names,
        )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", [4]),
        ("exact_dedup", [0, 1, 5]),
        ("simhash_near_dedup", [1, 3, 6]),
        ("benchmark_decontamination", [2]),
    ],
)
def test_filter_stage_leaves_remaining_rows_unchanged(results, stage, dropped):
    columns = ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS, "odd.name"]
    extra_values = ("mine",) * (len(CONFLICTING_COLUMNS) + 1)
    assert results(stage).column_names == results(stage, "none").column_names == columns
    assert to_row_multiset(results(stage), *columns) == Counter(
        row + extra_values for i, row in enumerate(ROWS) if i not in dropped
    )
    assert results(stage, "none").num_rows == 0
