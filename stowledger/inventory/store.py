"""Storage backends that persist the inventory between runs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from stowledger.inventory.upsert import filter_active, build_upsert_rows
from stowledger.operators.joins import anti_join_by_id, build_id_filter
from stowledger.schemas import INVENTORY_SCHEMA, INVENTORY_TABLE
from stowledger.sources.parquet import read_table, table_path
from stowledger.sources.versioned import StreamBatch, VersionedTable


class InventoryStore(Protocol):
    """Interface that a run uses to read and update the inventory."""

    def read(self) -> DataFrame:
        """Return the committed rows."""

    def count(self, active_only: bool = False) -> int:
        """Return the number of committed rows."""

    def upsert(
        self,
        snapshot: DataFrame,
        run_time: datetime,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Atomically upsert a full snapshot. `before_commit` is called once the data is written."""

    def upsert_some(
        self, snapshot: DataFrame, run_time: datetime, batch: StreamBatch | None = None
    ) -> None:
        """Atomically upsert a partial snapshot without rewriting other rows."""


class FolderInventory:
    """A Parquet-backed inventory. Reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, INVENTORY_SCHEMA, key=["fileset_id"], wide_rows=True
        )

    @classmethod
    def create(cls, df: DataFrame, path: str) -> "FolderInventory":
        """Create an inventory from existing rows, such as an export of the table it replaces."""
        inventory = cls(df.sparkSession, path)
        if inventory.table.version().number:
            raise FileExistsError(f"there already is an inventory at {path}")
        inventory.table.replace(df.selectExpr(*INVENTORY_SCHEMA.names))
        return inventory

    def read(self) -> DataFrame:
        return self.table.read()

    def count(self, active_only: bool = False) -> int:
        return (filter_active(self.read()) if active_only else self.read()).count()

    def upsert(
        self,
        snapshot: DataFrame,
        run_time: datetime,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Upsert a snapshot without shuffling the lists it replaces. Stage it first, as its IDs are read twice."""

        def apply_upsert(existing: DataFrame) -> DataFrame:
            return build_upsert_rows(existing, snapshot, run_time).unionByName(
                anti_join_by_id(existing, snapshot, "fileset_id")
            )

        self.table.replace(apply_upsert, before_commit)

    def upsert_some(
        self, snapshot: DataFrame, run_time: datetime, batch: StreamBatch | None = None
    ) -> None:
        id_filter = build_id_filter(snapshot, "fileset_id")
        self.table.add(
            lambda existing: build_upsert_rows(existing, snapshot, run_time),
            batch,
            id_filter,
        )


@dataclass(frozen=True)
class ReadOnlyInventory:
    """An inventory loaded lazily by `read`, such as an export. Supports dry runs only."""

    read: Callable[[], DataFrame]

    def count(self, active_only: bool = False) -> int:
        return (filter_active(self.read()) if active_only else self.read()).count()

    def upsert(self, *args, **kwargs) -> None:
        raise PermissionError(
            "an exported inventory cannot be written; adopt it as a folder inventory first"
        )

    upsert_some = upsert


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live inventory from `fileset_inventory/` under `data_dir`, falling back to its Parquet export."""
    live_table = FolderInventory(spark, f"{data_dir}/{INVENTORY_TABLE}").table
    version = live_table.version()
    if version.number:
        return live_table.read(version)
    return read_table(spark, table_path(data_dir, INVENTORY_TABLE), INVENTORY_SCHEMA)
