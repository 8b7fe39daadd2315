"""Shared runtime for streaming jobs: file sources, checkpointing and exactly-once micro-batch processing."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowledger.functions.columns import aliased_exprs
from stowledger.operators.joins import lookup, build_id_filter
from stowledger.operators.kernels import count_repeats
from stowledger.schemas import CATALOG_SCHEMAS, LONG
from stowledger.session import create_empty_df
from stowledger.sources.catalog import rename_catalog_columns
from stowledger.sources.versioned import StreamBatch, VersionedTable

# Stream-stream joins retain every row because a match can arrive at any time. Keep that state on
# disk in RocksDB and write only its changelog to the checkpoint.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamContext:
    """Directories and trigger settings for a streaming job.

    New rows arrive as fully written Parquet files moved anywhere under `<inbox>/<table>/`. The job
    stores its checkpoint and tables in `home` and resumes from there. Without a trigger `interval`
    (e.g. '1 minute'), it processes the available data and stops. `state_partitions` cannot be
    changed after the first run.
    """

    spark: SparkSession
    inbox: str
    home: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30
    state_partitions: int | None = None

    def arrivals(self, table: str) -> DataFrame:
        """Read a catalog table as a stream, using the library's column names."""
        reader = self._session.readStream.schema(CATALOG_SCHEMAS[table])
        # By default, Spark skips files more than a week older than the newest file.
        reader = reader.options(
            maxFileAge="36500d",
            maxBytesPerTrigger=self.max_batch_bytes,
            recursiveFileLookup=True,
        )
        return rename_catalog_columns(table, reader.parquet(f"{self.inbox}/{table}"))

    def table(
        self, name: str, schema: StructType | str, **table_options
    ) -> VersionedTable:
        """Return one of the job's tables, passing `table_options` to `VersionedTable`."""
        return VersionedTable(
            self.spark, f"{self.home}/{name}", schema, **table_options
        )

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, StreamBatch], None],
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. After a failure, the last batch is replayed with the same ID."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union moves the batch into the caller's session, where adaptive query execution is enabled.
            batch_df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
            process_batch(
                batch_df,
                StreamBatch(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.home}/checkpoint").start()

    @cached_property
    def _session(self) -> SparkSession:
        """A separate session with the caller's config, so state store settings do not leak into the caller's session."""
        session = self.spark.newSession()
        settings = {**self.spark.conf.getAll, **_STATE_STORE_CONFIG}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        for key, value in settings.items() - session.conf.getAll.items():
            # Cluster-level settings cannot be changed at runtime and already apply to every session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        return session


class StreamingJob(Protocol):
    """A job that reads the catalog tables listed in `streams` as streaming sources."""

    streams: tuple[str, ...]
    context: StreamContext

    def start(self) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""


def pre_aggregate_duplicates(stream_df: DataFrame) -> DataFrame:
    """Combine duplicate rows within each task into one row with a `repeats` count, without keeping state.

    Streaming joins and deduplication have no map-side aggregation, so they would otherwise shuffle
    every row of a hot key to a single task.
    """
    return stream_df.mapInArrow(
        count_repeats, StructType(list(stream_df.schema)).add("repeats", LONG)
    )


def merge_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    agg_funcs: Mapping[str, str],
    batch: StreamBatch,
) -> None:
    """Upsert `updates_df` (one row per key) into `table`, combining each column with its function in `agg_funcs`."""

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        matched_df = lookup(
            existing_df, updates_df.select(*table.key), table.key, "left_semi"
        )
        agg_exprs = {
            column: f"{function}({column})" for column, function in agg_funcs.items()
        }
        return (
            matched_df.unionByName(updates_df)
            .groupBy(*table.key)
            .agg(*aliased_exprs(**agg_exprs))
        )

    table.add(merge_with_existing, batch, build_id_filter(updates_df, table.key[0]))
