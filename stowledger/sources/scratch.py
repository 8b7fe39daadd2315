"""Intermediate results that outlive any executor, kept in the folder named by `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stowledger.sources.filesystem import Location

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# zstd compresses rows with long lists of similar paths much better than Spark's default codec.
WIDE_ROW_OPTIONS = {"compression": "zstd"}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stowledger-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for data that must outlive the call that writes it."""
    return f"{get_shared_folder(spark)}/stowledger-{label}-{uuid4().hex}"


def new_output_path(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return the next `attempt-<number>` path in `output_dir`, or a scratch path if `output_dir` is None.

    This lets a partially failed job be retried with the same arguments without overwriting anything.
    """
    if output_dir is None:
        return new_scratch_path(spark, label)
    matches = (
        re.fullmatch(r"attempt-(\d+)", name)
        for name in Location(spark, output_dir).names()
    )
    return f"{output_dir.rstrip('/')}/attempt-{max((int(match[1]) for match in matches if match), default=0) + 1:04d}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a temporary folder in the shared folder and delete it when the context exits."""
    return Location(spark, get_shared_folder(spark)).temporary_folder(
        f"stowledger-{label}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow rows that are reread in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Best for wide rows where later reads benefit from column pruning."""
    return write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged_for_now(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `stage_to_parquet`, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield write_and_read_back(rows, f"{folder}/rows", **WIDE_ROW_OPTIONS)


def write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. `path` must not already exist."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
