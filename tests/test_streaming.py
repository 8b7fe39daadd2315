"""Tests for streaming jobs with out-of-order data and failures between commits."""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stowledger.inventory.store import FolderInventory, read_inventory
from stowledger.sources.catalog import Catalog
from stowledger.sources.versioned import VersionedTable
from stowledger.streaming.files import FileTotals, QuotaAlerts
from stowledger.streaming.images import ImageContainment
from stowledger.streaming.imports import DailyImports, ImportSessions
from stowledger.streaming.inventory import InventoryUpsert
from stowledger.streaming.runtime import StreamContext
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    INVALID_CATALOG,
    NOW,
    SMALL_INVENTORY,
    UPSERTED_INVENTORY,
    create_arrow_table,
)

MORNING = datetime(2024, 3, 10, 1, 45)


@pytest.fixture
def context(spark, tmp_path):
    return StreamContext(
        spark, str(tmp_path / "inbox"), str(tmp_path / "home"), state_partitions=2
    )


@pytest.fixture
def feed(monkeypatch):
    """Write input rows and run the job. With `fail_after`, fail just after committing to that table, then restart."""

    def run_job(job, fail_after: str | None = None, **rows_by_table):
        for table in job.streams:
            Path(job.context.inbox, table).mkdir(parents=True, exist_ok=True)
        for table, rows in rows_by_table.items():
            pq.write_table(
                create_arrow_table(table, rows),
                Path(job.context.inbox, table, f"{uuid4().hex}.parquet"),
            )
        if fail_after:
            original_add = VersionedTable.add

            def add_and_fail(table, *args):
                original_add(table, *args)
                if table.path.endswith(fail_after):
                    raise InterruptedError("stopped on purpose")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                patch.setattr(VersionedTable, "add", add_and_fail)
                job.start().awaitTermination()
        job.start().awaitTermination()

    return run_job


def test_file_totals_count_retried_entry_once_across_failures(
    spark, context, small_data, feed
):
    job = FileTotals(context, Catalog.from_folder(spark, small_data))
    feed(
        job,
        "totals",
        filesetentry=[(1, 11, "a"), (1, 11, "a"), (1, 19, "gone"), (None, 11, "stray")],
    )
    assert collect_sorted_rows(job.totals.read()) == [(1, 3, 1, 1, 100_000)]
    feed(
        job,
        "counted",
        filesetentry=[
            (1, 11, "elsewhere"),
            (1, 13, None),
            (2, None, "x"),
            (1, 19, "gone"),
        ],
    )
    assert collect_sorted_rows(job.totals.read()) == [
        (1, 6, 2, 2, 100_000),
        (2, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        (None, 11, "stray"),
        (1, 19, "gone"),
        (1, 19, "gone"),
        (2, None, "x"),
    ]


def test_quota_alert_fires_once_per_threshold_reached(spark, context, small_data, feed):
    job = QuotaAlerts(
        context,
        Catalog.from_folder(spark, small_data),
        [100_000, 200_000, 250_000, 250_001],
    )
    feed(job, "alerts", filesetentry=[(1, 11, None)])
    assert collect_sorted_rows(job.alerts.read()) == [(10, 100_000, "lab-a")]
    feed(job, "usage", filesetentry=[(4, 11, None), (4, 12, None), (3, 11, None)])
    alerts = [row[:2] for row in collect_sorted_rows(job.alerts.read())]
    assert alerts == [(10, 100_000), (10, 200_000), (10, 250_000), (98, 100_000)]


def test_daily_imports_join_late_data_from_either_stream(context, feed):
    job = DailyImports(context)
    old_event_time = datetime(2001, 1, 1)
    evening = MORNING + timedelta(hours=20)
    feed(
        job,
        fileset=[(1, 1, None, 100), (2, 1, None, 100)],
        audit_event=[(101, evening), (102, None)],
    )
    assert collect_sorted_rows(job.counts.read()) == []
    feed(
        job,
        "counts",
        fileset=[(3, 1, 5, 102), (4, 1, 5, 103)],
        audit_event=[(100, MORNING)],
    )
    feed(
        job,
        fileset=[(5, 1, None, 101), (6, 1, None, 100)],
        audit_event=[(103, old_event_time)],
    )
    assert collect_sorted_rows(job.counts.read()) == [
        (None, MORNING.date(), 4, MORNING, evening),
        (5, old_event_time.date(), 1, old_event_time, old_event_time),
    ]


def test_first_link_marks_image_contained_regardless_of_arrival_order(context, feed):
    job = ImageContainment(context)
    feed(
        job, image=[(1, 7), (2, 7), (9, None)], datasetimagelink=[(None, 3), (5, None)]
    )
    assert collect_sorted_rows(job.counts.read()) == [(7, 2, 2)]
    feed(job, "counts", image=[(3, 7)], datasetimagelink=[(5, 1), (6, 1)])
    feed(job, datasetimagelink=[(5, 1), (8, 3), (5, 9)])
    assert collect_sorted_rows(job.counts.read()) == [(7, 3, 1)]


def test_late_import_merges_two_sessions(context, catalog_with, feed):
    gap = timedelta(minutes=30)
    times = [
        MORNING,
        MORNING + gap,
        MORNING + 2 * gap,
        MORNING + 3 * gap + timedelta.resolution,
    ]
    job = ImportSessions(context, catalog_with(audit_event=list(enumerate(times))), gap)
    feed(
        job,
        fileset=[(1, 5, None, 0), (2, 5, None, 2), (3, 5, None, 3), (4, None, None, 1)],
    )
    assert job.sessions.read().count() == 3
    feed(job, "sessions", fileset=[(5, 5, None, 1)])
    assert collect_sorted_rows(job.sessions.read()) == [
        (5, times[0], times[2], 3),
        (5, times[3], times[3], 1),
    ]


def test_invalid_fileset_is_quarantined_and_valid_ones_are_upserted(
    spark, context, small_data, catalog_with, feed
):
    inventory = FolderInventory.create(
        read_inventory(spark, small_data), f"{context.home}/inventory"
    )
    job = InventoryUpsert(context, catalog_with(**INVALID_CATALOG), inventory, NOW)
    feed(job, "quarantine", fileset=INVALID_CATALOG["fileset"] * 2)
    assert collect_sorted_rows(inventory.read()) == [
        UPSERTED_INVENTORY[0],
        SMALL_INVENTORY[1],
        *UPSERTED_INVENTORY[2:],
    ]
    assert collect_sorted_rows(job.quarantine.read().select("fileset_id", "rule")) == [
        (2, "negative_size")
    ]


def test_job_with_trigger_interval_stays_active_and_limits_batch_size(
    spark, context, small_data
):
    inbox = Path(context.inbox, "filesetentry")
    inbox.mkdir(parents=True)
    for file_id in (11, 12):
        pq.write_table(
            create_arrow_table("filesetentry", [(1, file_id, None)]),
            inbox / f"{file_id}.parquet",
        )
    job = FileTotals(
        replace(context, interval="1 second", max_batch_bytes=1),
        Catalog.from_folder(spark, small_data),
    )
    query = job.start()
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert job.totals.version().number == 2 and collect_sorted_rows(
        job.totals.read()
    ) == [(1, 2, 0, 2, 250_000)]


def test_file_with_old_modification_time_is_not_skipped(
    spark, context, small_data, feed
):
    job = FileTotals(context, Catalog.from_folder(spark, small_data))
    feed(job, filesetentry=[(1, 11, None)])
    delayed_path = Path(context.inbox, "filesetentry", "delayed.parquet")
    pq.write_table(create_arrow_table("filesetentry", [(1, 12, None)]), delayed_path)
    os.utime(delayed_path, (MORNING.timestamp(), MORNING.timestamp()))
    feed(job)
    assert collect_sorted_rows(job.totals.read()) == [(1, 2, 0, 2, 250_000)]


def test_job_leaves_session_config_unchanged(spark, context, feed):
    original_conf = spark.conf.getAll
    feed(DailyImports(context))
    assert spark.conf.getAll == original_conf
