"""Daily import counts per group and import sessions per owner. Late data is never dropped."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stowledger.functions.columns import aliased_exprs, timestamp_ntz_lit
from stowledger.operators.joins import prune_to_batch, build_range_filter
from stowledger.operators.sessions import sessions, explode_time_buckets
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint
from stowledger.sources.versioned import StreamBatch
from stowledger.streaming.runtime import (
    StreamContext,
    merge_aggregates,
    pre_aggregate_duplicates,
)


class DailyImports:
    """Joins the fileset and creation event streams, and maintains `counts` per group and day."""

    streams = ("fileset", "audit_event")

    def __init__(self, context: StreamContext):
        self.context = context
        self.counts = context.table(
            "counts",
            "group_id BIGINT, day DATE, filesets BIGINT, first_import_at TIMESTAMP_NTZ, last_import_at TIMESTAMP_NTZ",
            key=["group_id", "day"],
        )

    def start(self) -> StreamingQuery:
        filesets = (
            self.context.arrivals("fileset")
            .filter("creation_id IS NOT NULL")
            .select("creation_id", "group_id")
        )
        events = self.context.arrivals("audit_event").filter("imported_at IS NOT NULL")
        return self.context.start(
            pre_aggregate_duplicates(filesets).join(events, "creation_id"), self._apply
        )

    def _apply(self, imports: DataFrame, batch: StreamBatch) -> None:
        daily_aggregates = imports.groupBy(
            "group_id", *aliased_exprs(day="CAST(imported_at AS DATE)")
        ).agg(
            *aliased_exprs(
                filesets="sum(repeats)",
                first_import_at="min(imported_at)",
                last_import_at="max(imported_at)",
            )
        )
        merge_functions = {
            "filesets": "sum",
            "first_import_at": "min",
            "last_import_at": "max",
        }
        # The join commits its state when its output is consumed, so evaluate it exactly once, even on replay.
        merge_aggregates(
            self.counts, checkpoint(daily_aggregates), merge_functions, batch
        )


class ImportSessions:
    """Maintains each owner's `sessions`: sequences of imports separated by at most `gap`.

    Each batch reads and rewrites only the sessions near its event times. A late row may merge two
    sessions, in which case the later one is deleted.
    """

    streams = ("fileset",)

    def __init__(self, context: StreamContext, catalog: Catalog, gap: timedelta):
        self.context = context
        self.catalog = catalog
        self.gap = gap
        self.sessions = context.table(
            "sessions",
            "owner_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, filesets BIGINT",
            key=["owner_id", "session_start"],
            removed_if="filesets = 0",
            sort_by=["session_start", "owner_id"],
        )

    def start(self) -> StreamingQuery:
        return self.context.start(
            self.context.arrivals("fileset").filter("owner_id IS NOT NULL"), self._apply
        )

    def _apply(self, filesets: DataFrame, batch: StreamBatch) -> None:
        events = prune_to_batch(self.catalog.events, filesets, "creation_id")
        new_sessions = checkpoint(
            filesets.join(
                events.filter("imported_at IS NOT NULL"), "creation_id"
            ).selectExpr(
                "owner_id",
                "imported_at AS session_start",
                "imported_at AS session_end",
                "1L AS filesets",
            )
        )
        time_filter = build_range_filter(
            new_sessions, "session_start", self._within_reach
        )
        self.sessions.add(
            lambda existing_sessions: self._changes(existing_sessions, new_sessions),
            batch,
            time_filter,
        )

    def _within_reach(self, min_time: datetime, max_time: datetime) -> Column:
        # Safe for pruning: sessions only grow, so if a row matches this filter, its later versions match too.
        lower_bound = timestamp_ntz_lit(min_time) - lit(self.gap)
        upper_bound = timestamp_ntz_lit(max_time) + lit(self.gap)
        return (col("session_end") >= lower_bound) & (
            col("session_start") <= upper_bound
        )

    def _changes(
        self, existing_sessions: DataFrame, new_sessions: DataFrame
    ) -> DataFrame:
        affected_buckets = (
            explode_time_buckets(new_sessions, self.gap, reach=1)
            .select("owner_id", "slot")
            .distinct()
        )
        candidate_sessions = (
            explode_time_buckets(existing_sessions, self.gap, reach=0)
            .join(affected_buckets, ["owner_id", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )
        merged_sessions = sessions(
            candidate_sessions.unionByName(new_sessions),
            "owner_id",
            "filesets",
            self.gap,
        )
        tombstones = candidate_sessions.selectExpr(
            "owner_id", "session_start", "session_end", "0L AS filesets"
        )
        return (
            merged_sessions.unionByName(tombstones)
            .groupBy("owner_id", "session_start")
            .agg(
                *aliased_exprs(session_end="max(session_end)", filesets="max(filesets)")
            )
        )
