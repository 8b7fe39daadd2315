"""Materialization of intermediate results, so that losing an executor only reruns that executor's tasks."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from stowledger.operators.joins import MAX_BROADCAST_IDS
from stowledger.sources.scratch import (
    new_scratch_path,
    temporary_folder,
    write_and_read_back,
)

Store = Callable[[DataFrame], DataFrame]

# Applied while a step is being written, unless already set on the session. They do not affect results.
_STEP_SETTINGS = {
    # Prevent shuffle files from accumulating on disk across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows hold full documents, so default-sized batches use a lot of memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that backs an operator's result. Its files remain in the shared scratch directory."""
    with _apply_step_settings(df.sparkSession):
        return write_and_read_back(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary shared directory, which is deleted on exit."""
    step_ids = count()
    with temporary_folder(spark, label) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            with _apply_step_settings(spark):
                return write_and_read_back(df, f"{temp_dir}/step-{next(step_ids)}")

        yield materialize


def broadcast_if_small(df: DataFrame, values: int | None = None) -> DataFrame:
    """Add a broadcast hint if the value count (`values`, or the row count by default) is within the limit."""
    return (
        broadcast(df)
        if (df.count() if values is None else values) <= MAX_BROADCAST_IDS
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_STEP_SETTINGS`, using reference counts to unset them when the last concurrent step finishes."""
    with _settings_lock:
        managed_keys = [
            key
            for key in _STEP_SETTINGS
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _settings_ref_counts[spark, key] += 1
            spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    spark.conf.unset(key)
