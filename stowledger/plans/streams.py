"""Streaming jobs driven by a replay of the data directory. Each returns its table after the last micro-batch."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stowledger.plans.defaults import (
    GROUP_QUOTAS,
    RUN_TIME,
    SESSION_GAP_MINUTES,
    create_working_copy,
)
from stowledger.sources.catalog import Catalog
from stowledger.streaming.files import FileTotals, QuotaAlerts
from stowledger.streaming.images import ImageContainment
from stowledger.streaming.imports import DailyImports, ImportSessions
from stowledger.streaming.inventory import InventoryUpsert
from stowledger.streaming.replay import replay, create_replay_context


def stream_inventory_upsert(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Keep the inventory current by upserting filesets as they arrive."""
    inventory = create_working_copy(spark, data_dir)
    context = create_replay_context(spark, data_dir, InventoryUpsert.streams)
    replay(
        InventoryUpsert(
            context, Catalog.from_folder(spark, data_dir), inventory, run_time
        ),
        data_dir,
    )
    return inventory.read()


def stream_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running file counts and bytes per fileset, deduplicating retried entries."""
    job = FileTotals(
        create_replay_context(spark, data_dir, FileTotals.streams),
        Catalog.from_folder(spark, data_dir),
    )
    replay(job, data_dir)
    return job.totals.read()


def stream_quota_alerts(
    spark: SparkSession, data_dir: str, *, levels: Sequence[int] = GROUP_QUOTAS
) -> DataFrame:
    """Emit an alert exactly once whenever incoming files bring a group's usage to a quota level."""
    context = create_replay_context(spark, data_dir, QuotaAlerts.streams)
    job = QuotaAlerts(context, Catalog.from_folder(spark, data_dir), levels)
    replay(job, data_dir)
    return job.alerts.read()


def stream_daily_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imports per group and day from the fileset and creation event streams, regardless of arrival order."""
    job = DailyImports(create_replay_context(spark, data_dir, DailyImports.streams))
    replay(job, data_dir)
    return job.counts.read()


def stream_import_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each owner's incoming imports into sessions."""
    context = create_replay_context(spark, data_dir, ImportSessions.streams)
    job = ImportSessions(
        context, Catalog.from_folder(spark, data_dir), timedelta(minutes=gap_minutes)
    )
    replay(job, data_dir)
    return job.sessions.read()


def stream_image_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each fileset's uncontained image count as images and their links arrive on separate streams."""
    job = ImageContainment(
        create_replay_context(spark, data_dir, ImageContainment.streams)
    )
    replay(job, data_dir)
    return job.counts.read()
