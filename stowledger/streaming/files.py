"""Running totals and quota alerts over a stream of file entries.

A retried entry can arrive at any time and must be counted once, so these jobs deduplicate against all
previously counted key pairs. The pairs are stored in a table rather than in streaming state, so each
micro-batch runs as a regular batch query, with map-side aggregation and skew handling for hot filesets
or files. The table is sorted by file ID, and each batch reads only the ranges containing its files.

The deduplication table is always committed last. A batch replayed after a failure therefore identifies
the same pairs as new, and tables that have already committed the batch skip it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowledger.analytics.growth import explode_crossed_quotas
from stowledger.functions.columns import aliased_exprs
from stowledger.operators.joins import lookup, prune_to_batch, build_id_filter
from stowledger.session import run_concurrently
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import checkpoint
from stowledger.sources.versioned import StreamBatch, VersionedTable
from stowledger.streaming.runtime import StreamContext, merge_aggregates


class FileTotals:
    """Maintains per-fileset counts of entries, rejected entries, distinct files and bytes in `totals`.

    Entries with a null fileset ID or no matching file are written to `quarantine`.
    """

    streams = ("filesetentry",)

    _MEASURES = {
        "entries": "sum(entries)",
        "rejected_entries": "sum(IF(stored, 0, entries))",
        "source_file_count": "count_if(new)",
        "total_bytes": "coalesce(sum(IF(new, size_bytes, 0)), 0)",
    }

    def __init__(self, context: StreamContext, catalog: Catalog):
        self.context = context
        self.catalog = catalog
        totals_schema = ", ".join(
            f"{name} BIGINT" for name in ("fileset_id", *self._MEASURES)
        )
        self.totals = context.table("totals", totals_schema, key=["fileset_id"])
        self.quarantine = context.table(
            "quarantine",
            "fileset_id BIGINT, originalfile_id BIGINT, client_path STRING",
        )
        self._counted = _get_counted_files_table(context, "fileset_id")

    def start(self) -> StreamingQuery:
        return self.context.start(self.context.arrivals("filesetentry"), self._apply)

    def _apply(self, entries: DataFrame, batch: StreamBatch) -> None:
        dedup_keys = ["fileset_id", "originalfile_id"]
        counted_pairs, files = map(
            build_id_filter(entries, "originalfile_id"),
            [self._counted.read(), self.catalog.files],
        )
        batch_pairs = checkpoint(
            entries.groupBy(*dedup_keys)
            .agg(*aliased_exprs(entries="count(*)"))
            .join(counted_pairs.selectExpr("*", "true AS counted"), dedup_keys, "left")
            .join(files.selectExpr("*", "true AS found"), "originalfile_id", "left")
            .selectExpr(
                *dedup_keys,
                "entries",
                "size_bytes",
                "found IS NOT NULL AND fileset_id IS NOT NULL AS stored",
                "stored AND counted IS NULL AS new",
            )
        )
        rejected_entries = lookup(
            entries, batch_pairs.filter("NOT stored"), dedup_keys, "left_semi"
        )
        deltas = (
            batch_pairs.filter("fileset_id IS NOT NULL")
            .groupBy("fileset_id")
            .agg(*aliased_exprs(**self._MEASURES))
        )
        run_concurrently(
            self.context.spark,
            [
                lambda: self.quarantine.add(rejected_entries, batch),
                lambda: merge_aggregates(
                    self.totals, deltas, dict.fromkeys(self._MEASURES, "sum"), batch
                ),
            ],
        )
        self._counted.add(batch_pairs.filter("new").select(*dedup_keys), batch)


class QuotaAlerts:
    """Appends one row to `alerts` when a group's storage usage first reaches a quota level.

    Files are deduplicated per group across its filesets. `usage` holds each group's total bytes.
    """

    streams = ("filesetentry",)

    def __init__(self, context: StreamContext, catalog: Catalog, levels: Sequence[int]):
        self.context = context
        self.catalog = catalog
        self.levels = levels
        self.alerts = context.table(
            "alerts", "group_id BIGINT, quota_bytes BIGINT, group_name STRING"
        )
        self.usage = context.table(
            "usage", "group_id BIGINT, used_bytes BIGINT", key=["group_id"]
        )
        self._counted = _get_counted_files_table(context, "group_id")

    def start(self) -> StreamingQuery:
        return self.context.start(self.context.arrivals("filesetentry"), self._apply)

    def _apply(self, entries: DataFrame, batch: StreamBatch) -> None:
        dedup_keys = ["group_id", "originalfile_id"]
        filesets = prune_to_batch(self.catalog.filesets, entries, "fileset_id")
        counted_pairs, files = map(
            build_id_filter(entries, "originalfile_id"),
            [self._counted.read(), self.catalog.files],
        )
        new_files = checkpoint(
            entries.join(filesets.filter("group_id IS NOT NULL"), "fileset_id")
            .select(*dedup_keys)
            .distinct()
            .join(counted_pairs, dedup_keys, "left_anti")
            .join(files.filter("size_bytes > 0").drop("name"), "originalfile_id")
        )
        usage_deltas = new_files.groupBy("group_id").agg(
            *aliased_exprs(used_bytes="sum(size_bytes)")
        )
        merge_aggregates(self.usage, usage_deltas, {"used_bytes": "sum"}, batch)
        self.alerts.add(self._due_alerts, batch)
        self._counted.add(new_files.select(*dedup_keys), batch)

    def _due_alerts(self, existing_alerts: DataFrame) -> DataFrame:
        return (
            explode_crossed_quotas(self.usage.read(), "0", "used_bytes", self.levels)
            .join(existing_alerts, ["group_id", "quota_bytes"], "left_anti")
            .join(self.catalog.groups, "group_id", "left")
            .select("group_id", "quota_bytes", "group_name")
        )


def _get_counted_files_table(
    context: StreamContext, grouping_key: str
) -> VersionedTable:
    return context.table(
        "counted",
        f"{grouping_key} BIGINT, originalfile_id BIGINT",
        sort_by=["originalfile_id", grouping_key],
    )
