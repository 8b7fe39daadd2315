"""Counts of images that belong to no dataset, computed from separate image and link streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowledger.functions.columns import aliased_exprs
from stowledger.sources.scratch import checkpoint
from stowledger.sources.versioned import StreamBatch
from stowledger.streaming.runtime import (
    StreamContext,
    merge_aggregates,
    pre_aggregate_duplicates,
)


class ImageContainment:
    """Maintains each fileset's total and uncontained image counts in `counts`.

    An image is counted as uncontained on arrival. That count is retracted when the image joins with its
    first dataset link, regardless of which arrived first.
    """

    streams = ("image", "datasetimagelink")

    def __init__(self, context: StreamContext):
        self.context = context
        self.counts = context.table(
            "counts",
            "fileset_id BIGINT, image_count BIGINT, uncontained_image_count BIGINT",
            key=["fileset_id"],
        )

    def start(self) -> StreamingQuery:
        images = self.context.arrivals("image").filter("fileset_id IS NOT NULL")
        linked_image_ids = (
            self.context.arrivals("datasetimagelink")
            .select("image_id")
            .filter("image_id IS NOT NULL")
        )
        first_links = (
            pre_aggregate_duplicates(linked_image_ids)
            .select("image_id")
            .dropDuplicates()
        )
        increments = images.selectExpr("fileset_id", "1 AS images", "1 AS uncontained")
        retractions = images.join(first_links, "image_id").selectExpr(
            "fileset_id", "0 AS images", "-1 AS uncontained"
        )
        return self.context.start(increments.union(retractions), self._apply)

    def _apply(self, image_deltas: DataFrame, batch: StreamBatch) -> None:
        fileset_deltas = image_deltas.groupBy("fileset_id").agg(
            *aliased_exprs(
                image_count="sum(images)", uncontained_image_count="sum(uncontained)"
            )
        )
        # The join commits its state when its output is consumed, so evaluate it exactly once, even on replay.
        merge_aggregates(
            self.counts,
            checkpoint(fileset_deltas),
            {"image_count": "sum", "uncontained_image_count": "sum"},
            batch,
        )
