"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from stowledger.plans import files
from stowledger.plans.index import load_reference_sql
from tests.support.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.1", "messy"])
def data_dir(request, sample_data, messy_data):
    return messy_data if request.param == "messy" else sample_data(request.param)


def test_distinct_file_counts_are_within_five_percent_at_every_level(
    spark, data_dir, tmp_path
):
    exact_counts = run_sql(load_reference_sql("exact_distinct_files"), data_dir)
    estimates = collect_sorted_rows(
        files.approx_distinct_files(
            spark, data_dir, sketch_dir=str(tmp_path / "sketches")
        )
    )
    for estimate, expected in zip(
        estimates, collect_sorted_rows(exact_counts), strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert abs(estimate[4] - expected[4]) <= max(2, 0.05 * expected[4])
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches/attempt-0001")
    assert sketches_df.count() == sum(row[0] == "group_year" for row in estimates)


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes = dict(
        collect_sorted_rows(run_sql(load_reference_sql("sorted_file_sizes"), data_dir))
    )
    quantiles = collect_sorted_rows(files.approx_file_size_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (ext, p, len(sizes[ext])) for ext in sorted(sizes) for p in (50, 90, 99)
    ]
    for ext, percentile, count, size in quantiles:
        min_rank = bisect_left(sizes[ext], size) + 1
        max_rank = bisect_right(sizes[ext], size)
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_size_quantiles_preserve_64_bit_precision(spark, data_with):
    quantiles_df = files.approx_file_size_quantiles(
        spark, data_with(originalfile=[(1, "a.zarr", 2**53 + 1)])
    )
    assert collect_sorted_rows(quantiles_df) == [
        ("zarr", percentile, 1, 2**53 + 1) for percentile in (50, 90, 99)
    ]


@pytest.mark.parametrize("one_in", [20, 1000])
def test_frequent_directories_include_all_heavy_hitters_and_exclude_rare_ones(
    spark, data_dir, one_in
):
    exact_counts = dict(
        collect_sorted_rows(
            run_sql(load_reference_sql("entries_per_directory"), data_dir)
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(
        files.frequent_client_directories(spark, data_dir, one_in=one_in)
    )
    assert {
        directory
        for directory, count in exact_counts.items()
        if count * one_in >= total
    } <= {row[0] for row in actual}
    for directory, count, total_entries in actual:
        assert total_entries == total
        assert (
            exact_counts[directory]
            >= total / one_in / 2
            >= abs(count - exact_counts[directory])
        )
