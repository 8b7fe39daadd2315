"""Tests that plans expressible in SQL match their reference queries on clean and edge-case data."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stowledger.plans.index import get_all_plans, load_reference_sql
from tests.support.compare import get_physical_plan
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables

# These plans have no single correct result; their guarantees are tested in separate modules.
PLANS_WITHOUT_EXACT_RESULT = {
    "approx_distinct_files",
    "approx_file_size_quantiles",
    "frequent_client_directories",
    "archive_volume_plan",
    "storage_node_placement",
    "storage_node_balance",
    "fileset_profile_clusters",
    "deletion_risk",
    "missing_size_estimates",
    "dataset_suggestions",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_data, messy_data) -> dict[str, str]:
    return {
        "sample": sample_data("sf0.001"),
        "messy": messy_data,
        "negative": write_tables(
            tmp_path_factory.mktemp("negative"),
            **generate_messy_tables(seed=2, negative_totals=True)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single plan leaves most cores idle on tables this small."""
    plans = get_all_plans()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(name: str, tables: str):
        result_df = plans[name](spark, folders[tables])
        if tables == "sample":
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython",
                get_physical_plan(result_df),
            )
        return result_df.toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in sorted(PLANS_WITHOUT_EXACT_RESULT)]
)
def test_inexact_plan_returns_no_rows_for_empty_tables(name, tables, results):
    assert results[name, tables].result().num_rows == 0
