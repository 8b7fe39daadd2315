"""Storage usage and growth reports."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stowledger.analytics import datasets, growth, projects, usage
from stowledger.inventory.store import read_inventory
from stowledger.plans.defaults import OWNER_QUOTAS, RUN_TIME
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_scratch_path
from stowledger.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def usage_by_group_and_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage usage by group and owner, with group subtotals and a grand total."""
    return usage.usage_by_group_and_owner(Catalog.from_folder(spark, data_dir))


def owner_statements(
    spark: SparkSession, data_dir: str, *, statements_dir: str | None = None
) -> DataFrame:
    """Publish a storage statement per owner as JSON Lines partitioned by group, replacing the previous version."""
    statements = usage.owner_statements(read_inventory(spark, data_dir))
    path = statements_dir or new_scratch_path(spark, "statements")
    table = VersionedTable(
        spark, path, statements.schema, partition_by=["group_id"], file_format="json"
    )
    table.replace(statements.hint("rebalance", "group_id"))
    for unused_folder in table.expire(versions_kept=1):
        log.warning(
            "the statements in %s are superseded and can be removed", unused_folder
        )
    return table.read().select(*statements.columns)


def largest_filesets_per_group(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each group's largest filesets, with their owners and their share of the group's storage."""
    return usage.largest_filesets_per_group(
        Catalog.from_folder(spark, data_dir), places
    )


def shared_file_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's reported bytes, which count a shared file once per fileset, with its stored bytes."""
    return usage.shared_file_overcount(Catalog.from_folder(spark, data_dir))


def project_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage per project, both in full and apportioned to avoid double-counting filesets."""
    return projects.project_storage(Catalog.from_folder(spark, data_dir))


def project_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of projects that contain images from the same imports, and the storage they share."""
    return projects.project_overlap(Catalog.from_folder(spark, data_dir))


def dataset_reclaimable_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes that deleting each dataset would reclaim."""
    return datasets.dataset_reclaimable_bytes(Catalog.from_folder(spark, data_dir))


def monthly_storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's imported and cumulative storage per month, with missing months filled in."""
    return growth.monthly_storage_growth(Catalog.from_folder(spark, data_dir))


def import_spikes(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 28, factor: int = 5
) -> DataFrame:
    """Return each group's import days, flagging spikes relative to the lookback window."""
    return growth.import_spikes(
        Catalog.from_folder(spark, data_dir), lookback_days, factor
    )


def quota_crossings(
    spark: SparkSession, data_dir: str, *, levels: Sequence[int] = OWNER_QUOTAS
) -> DataFrame:
    """Return the import with which each owner first reached each quota level."""
    return growth.quota_crossings(Catalog.from_folder(spark, data_dir), levels)


def group_monthly_byte_days(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each group's monthly storage usage in byte-days, for billing."""
    return growth.group_monthly_byte_days(
        read_inventory(spark, data_dir), run_time.date()
    )


def fileset_survival(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report how long filesets are retained before deletion, per yearly cohort."""
    return growth.fileset_survival(read_inventory(spark, data_dir), run_time.date())
