"""Accounting runs, previewed or executed on a working copy of the inventory."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stowledger.inventory import upsert
from stowledger.inventory.run import (
    SUMMARY_FILE,
    Step,
    run_accounting,
    run_backfill,
    run_incremental,
)
from stowledger.inventory.snapshot import fileset_snapshot
from stowledger.inventory.store import (
    FolderInventory,
    ReadOnlyInventory,
    read_inventory,
)
from stowledger.plans.defaults import RUN_TIME, create_working_copy
from stowledger.schemas import LIFECYCLE_SCHEMA
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import new_scratch_path

_DRY_RUN_SCHEMA = """mode STRING, failed_rule STRING, filesets BIGINT, total_bytes BIGINT,
                      total_bytes_text STRING, total_gb STRING, existing_filesets BIGINT"""


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately when testing recovery."""


def dry_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract, validate and report without modifying the inventory, then return the run summary."""
    inventory = ReadOnlyInventory(lambda: read_inventory(spark, data_dir))
    summary = run_accounting(
        Catalog.from_folder(spark, data_dir), inventory, output_dir
    )
    return spark.read.schema(_DRY_RUN_SCHEMA).json(f"{summary.folder}/{SUMMARY_FILE}")


def write_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract, validate, upsert in a single commit and report, then return the stored inventory."""
    catalog = Catalog.from_folder(spark, data_dir)
    inventory = create_working_copy(spark, data_dir)
    run_accounting(catalog, inventory, output_dir, dry_run="false", run_time=run_time)
    return inventory.read()


def incremental_write_run(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert only filesets that are missing or soft-deleted in the inventory, then return the inventory."""
    inventory = create_working_copy(spark, data_dir)
    run_incremental(Catalog.from_folder(spark, data_dir), inventory, run_time)
    return inventory.read()


def inventory_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2022,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill an empty inventory with one run per January 1 from `first_year` and a final run at `run_time`."""
    year_starts = [
        datetime(year, 1, 1) for year in range(first_year, run_time.year + 1)
    ]
    inventory = FolderInventory(spark, new_scratch_path(spark, "inventory"))
    inventory.table.replace(inventory.read())
    run_backfill(
        Catalog.from_folder(spark, data_dir),
        inventory,
        sorted({*year_starts, run_time}),
    )
    measures = ["source_file_count", "image_count", "total_bytes"]
    return inventory.read().select("fileset_id", *measures, *LIFECYCLE_SCHEMA.names)


def write_run_restart(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery: return the visible inventory after a pre-commit failure, a post-commit failure and a full run.

    The three attempts are a day apart and share only the stored inventory and the output directory.
    """
    path = create_working_copy(spark, data_dir).table.path
    output_dir = new_scratch_path(spark, "run")
    attempt_dfs = []
    for day, last_step in enumerate([Step.WRITTEN, Step.COMMITTED, None]):
        with suppress(_SimulatedFailure):
            run_accounting(
                Catalog.from_folder(spark, data_dir),
                FolderInventory(spark, path),
                output_dir,
                dry_run="false",
                run_time=run_time + timedelta(days=day),
                on_step=_stop_after(last_step),
            )
        committed_rows = FolderInventory(spark, path).read()
        attempt_dfs.append(
            committed_rows.selectExpr(
                f"{day + 1} AS attempt",
                "fileset_id",
                "total_bytes",
                *LIFECYCLE_SCHEMA.names,
            )
        )
    return reduce(DataFrame.union, attempt_dfs)


def inventory_upsert(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the result of upserting the snapshot into the inventory, without validating or writing."""
    snapshot = fileset_snapshot(Catalog.from_folder(spark, data_dir))
    return upsert.upsert(read_inventory(spark, data_dir), snapshot, run_time)


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a write run would take on each inventory row, and the columns that would change."""
    snapshot = fileset_snapshot(Catalog.from_folder(spark, data_dir))
    return upsert.upsert_preview(read_inventory(spark, data_dir), snapshot)


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a write run would insert, update, restore and retain, and the resulting active rows."""
    return upsert.upsert_counts(
        read_inventory(spark, data_dir), Catalog.from_folder(spark, data_dir).filesets
    )


def _stop_after(last_step: Step | None) -> Callable[[Step], None]:
    def on_step(step: Step) -> None:
        if step is last_step:
            raise _SimulatedFailure(step)

    return on_step
