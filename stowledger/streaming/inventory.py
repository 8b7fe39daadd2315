"""Streaming upserts of filesets into the inventory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowledger.inventory.snapshot import build_partial_snapshot
from stowledger.inventory.store import InventoryStore
from stowledger.inventory.validation import first_broken_rule
from stowledger.schemas import SNAPSHOT_SCHEMA, TEXT
from stowledger.session import run_concurrently
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import staged_for_now
from stowledger.sources.versioned import StreamBatch
from stowledger.streaming.runtime import StreamContext


class InventoryUpsert:
    """Builds a snapshot row for each incoming fileset from the static catalog and upserts it.

    Rows that fail validation go to `quarantine` with the violated rule's name, so one bad row does not stop
    the stream or block valid rows. If `run_time` is not set, each batch uses the current time.
    """

    streams = ("fileset",)

    def __init__(
        self,
        context: StreamContext,
        catalog: Catalog,
        inventory: InventoryStore,
        run_time: datetime | None = None,
    ):
        self.context = context
        self.catalog = catalog
        self.inventory = inventory
        self.run_time = run_time
        self.quarantine = context.table(
            "quarantine", StructType(list(SNAPSHOT_SCHEMA)).add("rule", TEXT)
        )

    def start(self) -> StreamingQuery:
        return self.context.start(self.context.arrivals("fileset"), self._apply)

    def _apply(self, filesets: DataFrame, batch: StreamBatch) -> None:
        snapshot = build_partial_snapshot(
            self.catalog, filesets.dropDuplicates(["fileset_id"])
        )
        with staged_for_now(
            snapshot.withColumn("rule", first_broken_rule()), "snapshot"
        ) as staged_df:
            valid_df = staged_df.filter("rule IS NULL").drop("rule")
            writes = [
                lambda: self.quarantine.add(
                    staged_df.filter("rule IS NOT NULL"), batch
                ),
                lambda: self.inventory.upsert_some(
                    valid_df, self.run_time or datetime.now(UTC), batch
                ),
            ]
            run_concurrently(self.context.spark, writes)
