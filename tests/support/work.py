"""Helpers for measuring operator output rows and shuffle bytes from Spark session metrics."""

from base64 import b64encode
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from random import Random

from pyspark.sql import SparkSession


@contextmanager
def rows_by_operator(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Yield a list that is populated on exit with (operator, output row count) for each operator run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    row_counts = []
    previous_execution_id = get_latest_execution_id()
    yield row_counts
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metric_values = {
            entry._1(): entry._2()
            for entry in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in as_java(node.metrics()):
                if (
                    metric.name() == "number of output rows"
                    and metric.accumulatorId() in metric_values
                ):
                    row_counts.append(
                        (
                            node.name().strip(),
                            int(metric_values[metric.accumulatorId()].replace(",", "")),
                        )
                    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes it wrote."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - initial_bytes


def generate_incompressible_text(seed: int, size: int) -> str:
    """Generate random test text that shuffle compression cannot shrink."""
    return b64encode(Random(seed).randbytes(size)).decode()[:size]
