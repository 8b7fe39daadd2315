"""Scalability tests that check physical plans for skewed tasks, unnecessary scans and unbounded broadcasts."""

import random
import re
from datetime import timedelta
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from stowledger.analytics import projects
from stowledger.inventory.snapshot import fileset_snapshot, build_partial_snapshot
from stowledger.inventory.store import FolderInventory
from stowledger.operators import joins
from stowledger.operators.containment import find_best_earlier_sets
from stowledger.plans import extraction, runs, streams, usage
from stowledger.plans.index import load_reference_sql
from stowledger.schemas import CATALOG_SCHEMAS, LONG, TEXT, TIME
from stowledger.sources import versioned
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import get_shared_folder, temporary_folder
from stowledger.streaming.files import FileTotals, QuotaAlerts
from stowledger.streaming.images import ImageContainment
from stowledger.streaming.imports import ImportSessions
from stowledger.streaming.inventory import InventoryUpsert
from stowledger.streaming.runtime import StreamContext
from tests.support.compare import (
    assert_same_result,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import NOW, SMALL_SNAPSHOT
from tests.support.work import rows_by_operator

HISTORY_SIZE = 30_000
STREAMING_JOBS = {
    "totals": FileTotals,
    "alerts": lambda context, catalog: QuotaAlerts(context, catalog, [10]),
    "sessions": lambda context, catalog: ImportSessions(
        context, catalog, timedelta(minutes=30)
    ),
    "containment": lambda context, catalog: ImageContainment(context),
    "upsert": lambda context, catalog: InventoryUpsert(
        context,
        catalog,
        FolderInventory(context.spark, f"{context.home}/inventory"),
        NOW,
    ),
}


@pytest.fixture
def as_if_large(configured, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory) -> Catalog:
    """Build a catalog sorted by id, where row n of each table references row n of the others."""
    data_dir = tmp_path_factory.mktemp("history")
    expr_by_type = {
        LONG: "id",
        TEXT: "string(id)",
        TIME: "TIMESTAMP_NTZ '2000-01-01' + make_dt_interval(0, int(id))",
    }
    for table, schema in CATALOG_SCHEMAS.items():
        exprs = (
            (
                "id % 3"
                if field.name in ("owner_id", "group_id")
                else expr_by_type[field.dataType]
            )
            for field in schema
        )
        df = spark.range(
            3 if table.startswith("experimenter") else HISTORY_SIZE, numPartitions=2
        ).selectExpr(*exprs)
        df.toDF(*schema.names).write.option(
            "parquet.page.row.count.limit", 100
        ).parquet(f"{data_dir}/{table}.parquet")
    return Catalog.from_folder(spark, str(data_dir))


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))),
        )
    )


def test_lookup_splits_skewed_key_between_aggregations_unlike_plain_join(
    spark, as_if_large
):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    max_df = df.groupBy("key").max("value").toDF("key", "largest")
    for joined_df, expect_skew_join in [
        (joins.lookup(df, max_df, "key"), True),
        (df.join(max_df, "key"), False),
    ]:
        counts_df = joined_df.filter("value < largest").groupBy("key").count()
        assert collect_sorted_rows(counts_df) == [(0, 9999)]
        assert ("skew=true" in get_physical_plan(counts_df)) is expect_skew_join


def test_snapshot_uses_no_python_udfs_or_forced_broadcasts(
    spark, small_data, as_if_large
):
    plan = get_physical_plan(extraction.fileset_snapshot(spark, small_data))
    assert not re.search("Python|Arrow|Broadcast|SinglePartition", plan)


def test_totals_prune_unused_columns(spark, small_data):
    assert get_scanned_columns(extraction.storage_summary(spark, small_data)) == {
        "id",
        "fileset",
        "originalfile",
        "size",
    }
    assert get_scanned_columns(runs.inventory_counts(spark, small_data)) == {
        "id",
        "fileset_id",
        "deleted_at",
    }


def test_upsert_builds_snapshot_once_and_joins_images_to_links_once(
    spark, small_data, as_if_large
):
    plan = get_physical_plan(runs.inventory_upsert(spark, small_data))
    # The second scan of the image table reads a single column to count images.
    expected_scans = [*CATALOG_SCHEMAS, "image", "fileset_inventory"]
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == sorted(
        expected_scans
    )
    assert (
        plan.count("hashpartitioning(image_id") == 2
        and "ReadSchema: struct<fileset:bigint>" in plan
    )


def test_numbered_report_is_not_reshuffled(spark, small_data, as_if_large):
    plan = get_physical_plan(extraction.fileset_report(spark, small_data))
    assert (
        set(re.findall(r"partitioning\((\w+)", plan)) == {"_slice"}
        and "Scan parquet" not in plan
    )


@pytest.mark.parametrize(
    ("report", "size"),
    [(projects.project_storage, 3100), (projects.project_overlap, 4950)],
)
def test_project_reports_avoid_fileset_join_fan_out(
    spark, catalog_with, monkeypatch, report, size
):
    monkeypatch.setattr(projects, "PROJECTS_PER_LANE", 16)
    fileset_ids = range(100, 3100)
    # For project_storage, each fileset also gets a dedicated dataset and project.
    dedicated_links = (
        [(n, n) for n in fileset_ids] if report is projects.project_storage else []
    )
    catalog = catalog_with(
        fileset=[(n, None, None, None) for n in fileset_ids],
        image=[(n, n) for n in fileset_ids],
        datasetimagelink=[(dataset, n) for n in fileset_ids for dataset in (0, 1)]
        + dedicated_links,
        dataset=[(n, None) for n in range(3100)],
        projectdatasetlink=[(project, project % 2) for project in range(100)]
        + dedicated_links,
        project=[(n, None) for n in range(3100)],
    )
    with rows_by_operator(spark) as metrics:
        assert len(collect_sorted_rows(report(catalog))) == size
    assert max(row_count for _, row_count in metrics) <= 4 * len(fileset_ids)


def test_containment_avoids_all_pairs_comparison_for_frequent_items(spark):
    rng = random.Random(1)
    members = [
        (n, str(item), 1) for n in range(2000) for item in rng.sample(range(60), 10)
    ]
    with rows_by_operator(spark) as metrics:
        find_best_earlier_sets(
            create_df(spark, members, "set_id BIGINT, item STRING, weight BIGINT"),
            Fraction(4, 5),
        ).count()
    total_pairs = 2000 * 1999 / 2
    assert max(row_count for _, row_count in metrics) < total_pairs / 2


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_small_batch_avoids_full_history_scan(
    spark, long_history, monkeypatch, tmp_path, name
):
    context = StreamContext(
        spark, str(tmp_path / "inbox"), str(tmp_path / "home"), state_partitions=2
    )
    job = STREAMING_JOBS[name](context, long_history)
    monkeypatch.setitem(
        versioned._SMALL_PAGE_OPTIONS, "parquet.page.row.count.limit", 100
    )

    def write_batch(batch_id: int) -> None:
        for table in job.streams:
            df = long_history.table(table)
            predicate = f"IF({df.columns[0]} BETWEEN 500 AND 509, 2, {df.columns[0]} % 2) = {batch_id}"
            df.filter(predicate).write.parquet(f"{context.inbox}/{table}/{batch_id}")

    for batch_id in (0, 1):
        write_batch(batch_id)
        job.start().awaitTermination()
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    write_batch(2)
    with rows_by_operator(spark) as metrics:
        job.start().awaitTermination()
    assert (
        0
        < sum(
            row_count for operator, row_count in metrics if operator == "Scan parquet"
        )
        < HISTORY_SIZE / 10
    )


def test_large_batch_skips_cascading_id_pruning(spark, long_history, monkeypatch):
    predicate = "fileset_id % 3 = 0"
    expected = collect_sorted_rows(fileset_snapshot(long_history).filter(predicate))
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    with rows_by_operator(spark) as metrics:
        assert (
            collect_sorted_rows(
                build_partial_snapshot(
                    long_history, long_history.filesets.filter(predicate)
                )
            )
            == expected
        )
    assert (
        sum(row_count for operator, row_count in metrics if operator == "Scan parquet")
        < 15 * HISTORY_SIZE
    )


def test_evenly_spaced_ids_form_one_covering_range(spark):
    assert joins._compute_covering_ranges(spark.range(0, 3000, 3), 1000) == [(0, 2997)]


@pytest.mark.parametrize(
    "ids", [[], [None], [None, -(2**63), 2**63 - 1, *(n**3 for n in range(-40, 40))]]
)
def test_range_pruning_preserves_all_batch_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    batch_df = create_df(spark, [(n,) for n in ids], "id BIGINT")
    assert collect_sorted_rows(
        joins.prune_to_batch(batch_df.union(spark.range(2, 8)), batch_df, "id")
    ) == collect_sorted_rows(batch_df)


def test_largest_filesets_apply_partial_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(usage.largest_filesets_per_group(spark, small_data)),
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(100, True), (1, False)])
def test_batch_is_broadcast_only_within_id_limit(
    spark, small_data, as_if_large, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    catalog = Catalog.from_folder(spark, small_data)
    snapshot_df = build_partial_snapshot(
        catalog, catalog.filesets.filter("fileset_id < 3")
    )
    assert ("BroadcastExchange" in get_physical_plan(snapshot_df)) is broadcast
    assert collect_sorted_rows(snapshot_df) == SMALL_SNAPSHOT[:2]


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_file_totals,
        streams.stream_daily_imports,
        streams.stream_import_sessions,
    ],
)
def test_pruning_large_tables_preserves_results(spark, messy_data, monkeypatch, plan):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    assert_same_result(
        plan(spark, messy_data).toArrow(),
        run_sql(load_reference_sql(plan.__name__), messy_data),
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as temp_dir:
        local_path = Path(temp_dir.removeprefix("file:"))
        assert temp_dir.startswith(get_shared_folder(spark)) and local_path.is_dir()
    assert local_path.parent.is_dir() and not local_path.exists()
