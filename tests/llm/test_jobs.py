"""Compare the built-in jobs with brute-force and SQL references, using sample tables and synthetic edge cases."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from stowledger.llm import queries
from tests.llm import brute_force
from tests.llm.support import generate_text, read_stored_rows, write_corpus
from tests.support.compare import assert_same_result, collect_sorted_rows

PASSAGE = generate_text(1, 60)
BENCHMARK = [
    (2, PASSAGE.upper()),
    (10, generate_text(1, 14)),
    (10, "Two, words"),
    (3, "?!"),
    (4, None),
    (5, "ÉCOLE"),
]
# The addresses and numbers are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two_words",
    "école Ecole\x00ÉCOLE\xa0x   \x1c\x85 😀",
    "a" * 201,
    "ab" * 700,
    "ha " * 45,
    PASSAGE,
    PASSAGE,
    PASSAGE.replace(" ", "\n\t "),
    f"{generate_text(2, 247)} {generate_text(1, 13)}",
    f"{generate_text(3, 248)} {generate_text(1, 13)}",
    f"{generate_text(4, 30_000)} {PASSAGE} last.word@example.org",
    f"x{'é' * 100}y",
    f"©{'é' * 100}è",
    "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3.4@x.org",
    "+4111 1111 1111 11 5, 4111-1111-1111-1111, 4111111111111112, 4111 1111 1111 1111 0000, +1 (202) 555-0100 -",
    "+30569309025904 and +12 34",
]

# Maps each job to its schema and a reference function that computes its leading columns from (docs, benchmark).
EXPECTED = {
    queries.benchmark_decontamination: (
        "doc_id int64, n_words int64, n_hit int64, n_items int64, items_sha256 string, contaminated bool",
        brute_force.contamination,
    ),
    queries.simhash_near_dedup: (
        "doc_id int64, fingerprint string, component_id int64, kept bool",
        lambda docs, _: brute_force.simhash_components(docs),
    ),
    queries.personal_data_scan: (
        "doc_id int64, n_email int64, n_ip int64, n_card int64, n_phone int64, base_sha256 string, spans string",
        lambda docs, _: brute_force.expected_pii_rows(docs),
    ),
    queries.suffix_array_dedup: (
        "doc_id int64, n_bytes int64, n_removed int64, n_spans int64, kept_sha256 string",
        lambda docs, _: brute_force.remove_repeated_bytes(docs),
    ),
    queries.exact_dedup: (
        "doc_id int64, keep_id int64, group_size int64, kept bool, text_sha256 string",
        lambda docs, _: brute_force.group_exact_duplicates(docs),
    ),
    queries.substring_dedup: (
        "doc_id int64, n_words int64, n_removed int64, kept_sha256 string",
        lambda docs, _: brute_force.remove_repeated_windows(docs),
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_data):
    docs = [
        ((-1) ** i * i * 2**35, text, "en", "web")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("awkward"), docs, BENCHMARK, labels=[]
    )
    return {"sample": sample_data("sf0.001"), "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_job(job, folder):
        return job(spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, name): pool.submit(run_job, job, folder)
            for name, folder in folders.items()
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_matches_brute_force(results, folders, job, data):
    expected_schema, compute_expected = EXPECTED[job]
    docs = read_stored_rows(folders[data], "documents", "doc_id", "text")
    expected = sorted(
        compute_expected(
            docs, read_stored_rows(folders[data], "benchmark", "item_id", "text")
        )
    )
    result = results[job, data].result()
    assert (
        ", ".join(f"{field.name} {field.type}" for field in result.schema)
        == expected_schema
    )
    assert [row[: len(expected[0])] for row in collect_sorted_rows(result)] == expected


@pytest.mark.parametrize(
    "name", ["benchmark_decontamination", "exact_dedup", "substring_dedup"]
)
def test_job_matches_reference_sql(results, folders, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folders['sample']}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(queries.load_reference_sql(name)).to_arrow_table()
    assert_same_result(results[getattr(queries, name), "sample"].result(), expected)
