"""Tests comparing column expressions with Python reference implementations on generated input."""

import json
import os.path
import re

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from stowledger.functions import paths
from stowledger.functions.fingerprints import multiset_fingerprint, row_digest
from stowledger.functions.json_lists import (
    is_json_array,
    parse_json_objects,
    add_json_spacing,
)
from tests.support.compare import create_df, collect_sorted_rows

# A Spark job per value would be slow, so each example is a whole batch of values.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def batches_of(element_strategy):
    return st.lists(element_strategy, min_size=80, max_size=120)


# Synthetic JSON edge cases, many of them deliberately malformed.
JSON_EDGE_CASES = [
    *[
        "[1] x",
        "[1]]",
        "[1]}",
        "[1],[2]",
        '[1],"a":[2]',
        '[1],"closed":true}',
        "[1",
        "[1,]",
        "[01]",
        "[NaN]",
        "[tru]",
    ],
    *["['a']", "[{a:1}]", '["a\tb"]', r'["\x"]', r'["\u12"]', "[1]//", "\f[]"],
    *['"[]"', "{}", "", " \r\n[]\t", '["it\'s"]'],
    *[
        '[{"name":"a"},1]',
        '[{"name":"a"},null]',
        '[[{"name":"a"}]]',
        '[{"other":[{}],"name":"\\u00e9"},{}]',
    ],
]
JSON_TOKENS = [
    "[",
    "]",
    "[]",
    ",",
    "{}",
    "{",
    "}",
    '{"name":"a"}',
    '"name"',
    ":",
    "1",
    "null",
    " ",
    "'",
    '"',
    "\\",
]
fuzzed_json_arrays = st.lists(st.sampled_from(JSON_TOKENS), max_size=5).map(
    lambda tokens: "[" + "".join(tokens) + "]"
)
edge_case_text = st.text('ab./\\ \n",:{}😀', max_size=8)


def evaluate(spark, rows, ddl, *columns):
    return [
        tuple(row.values())
        for row in create_df(spark, rows, ddl).select(*columns).toArrow().to_pylist()
    ]


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


@batch_settings
@given(batches_of(fuzzed_json_arrays))
@example(JSON_EDGE_CASES)
def test_json_validation_and_parsing_match_strict_python_parser(spark, texts):
    actual = evaluate(
        spark,
        zip(texts),
        "text STRING",
        is_json_array("text"),
        parse_json_objects("text", ["name"]),
    )
    for text, (is_array, objects) in zip(texts, actual):
        value = parse_strict_json(text)
        assert is_array is isinstance(value, list), text
        is_object_array = is_array and all(
            isinstance(element, dict) for element in value
        )
        assert (objects is not None) is is_object_array, text
        if is_object_array and all(
            isinstance(element.get("name"), str | None) for element in value
        ):
            assert objects == [{"name": element.get("name")} for element in value]


@batch_settings
@given(
    batches_of(
        st.lists(
            st.fixed_dictionaries(
                {"a": st.none() | edge_case_text, "b": edge_case_text}
            ),
            max_size=2,
        )
    )
)
@example([[{"a": ',"b":', "b": '},{"a":'}, {"a": "x,", "b": "{"}]])
def test_json_spacing_is_added_only_outside_strings(spark, arrays):
    compact_json = [
        json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
        for value in arrays
    ]
    actual = evaluate(
        spark, zip(compact_json), "text STRING", add_json_spacing("text", ["a", "b"])
    )
    assert actual == [
        (json.dumps(value, ensure_ascii=False, sort_keys=True),) for value in arrays
    ]


@batch_settings
@given(batches_of(st.tuples(edge_case_text, edge_case_text, edge_case_text)))
def test_directory_functions_match_python_reference(spark, triples):
    pairs = [(prefix + first, prefix + second) for prefix, first, second in triples]
    pairs_df = create_df(spark, pairs, "p STRING, q STRING")
    directories_df = pairs_df.withColumns(
        {"a": paths.directory("p"), "b": paths.directory("q")}
    )
    columns = [
        "a",
        paths.depth("a"),
        paths.ancestors("a"),
        paths.common_ancestor("a", "b"),
    ]
    for (p, q), actual in zip(
        pairs, directories_df.select(*columns, paths.literal_directory("p")).collect()
    ):
        a, b = (
            [segment for segment in re.split(r"[/\\]", path)[:-1] if segment]
            for path in (p, q)
        )
        ancestors = ["/".join(a[: depth + 1]) for depth in range(len(a))]
        literal_dir = p[: max(p.rfind("/"), p.rfind("\\")) + 1]
        assert tuple(actual) == (
            "/".join(a),
            len(a),
            ancestors,
            "/".join(os.path.commonprefix([a, b])),
            literal_dir,
        )


def test_extension(spark):
    expected = {
        "a.NII.GZ": "gz",
        "a.": "",
        "README": "",
        None: "",
        ".Hidden": "hidden",
        "x.É T": "É t",
    }
    assert (
        dict(
            evaluate(
                spark, zip(expected), "name STRING", "name", paths.extension("name")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("first", "second", "same"),
    [
        ([("a", 1), ("b", 2), ("a", 1)], [("b", 2), ("a", 1), ("a", 1)], True),
        ([("a", 1), ("a", 1), ("b", 2)], [("a", 1), ("b", 2), ("b", 2)], False),
        ([("a", 1), ("b", 2)], [("a", 2), ("b", 1)], False),
        ([("a1", 1)], [("a", 11)], False),
    ],
)
def test_fingerprints_ignore_order_and_count_duplicates(spark, first, second, same):
    rows = [(1, *row) for row in first] + [(2, *row) for row in second]
    df = create_df(spark, rows, "bag INT, name STRING, size BIGINT")
    fingerprints_df = (
        df.withColumn("digest", row_digest("name", "size"))
        .groupBy("bag")
        .agg(multiset_fingerprint("digest"))
    )
    (_, first_fingerprint), (_, second_fingerprint) = collect_sorted_rows(
        fingerprints_df
    )
    assert (first_fingerprint == second_fingerprint) is same
