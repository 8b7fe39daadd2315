"""Replay exported tables through a streaming job, for backfills or test runs."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from stowledger.session import run_concurrently
from stowledger.sources.catalog import Catalog
from stowledger.sources.filesystem import Location
from stowledger.sources.parquet import table_path
from stowledger.sources.scratch import new_scratch_path
from stowledger.streaming.runtime import StreamContext, StreamingJob

_EXPORT_BYTES_PER_STATE_PARTITION = 32 * 2**20


def create_replay_context(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> StreamContext:
    """Create a context in a new shared scratch directory, with one state partition per core or more for large tables."""
    total_bytes = sum(
        Location(spark, table_path(data_dir, table)).size() for table in tables
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // _EXPORT_BYTES_PER_STATE_PARTITION,
    )
    scratch_dir = new_scratch_path(spark, "stream")
    return StreamContext(
        spark,
        f"{scratch_dir}/inbox",
        f"{scratch_dir}/home",
        state_partitions=num_partitions,
    )


def replay(job: StreamingJob, data_dir: str, num_batches: int = 3) -> None:
    """Replay the job's source tables into its inbox in `num_batches` batches, running the job once per batch.

    Rows are assigned to batches independently of their content. As in production, they can arrive
    late, duplicated or before the rows they reference.
    """
    spark = job.context.spark
    inbox = job.context.inbox
    catalog = Catalog.from_folder(spark, data_dir)
    staging_dir = f"{inbox}/_replay-{uuid4().hex}"

    def stage_table(table: str) -> None:
        batch_col = expr(
            f"pmod(xxhash64('{table}', monotonically_increasing_id()), {num_batches:d})"
        )
        catalog.table(table).withColumn("wave", batch_col).write.partitionBy(
            "wave"
        ).parquet(f"{staging_dir}/{table}")
        Location(spark, f"{inbox}/{table}").create_folder()

    run_concurrently(spark, [partial(stage_table, table) for table in job.streams])
    for batch_index in range(num_batches):
        for table in job.streams:
            partition_dir = Location(spark, f"{staging_dir}/{table}/wave={batch_index}")
            if partition_dir.exists():
                partition_dir.move_to(Location(spark, f"{inbox}/{table}/{uuid4().hex}"))
        job.start().awaitTermination()
