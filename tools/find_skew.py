"""Detect data skew from Spark's event log: stages where one task processes a large share of the rows.

usage: python -m tools.find_skew DATA_DIR [QUERY_PATTERN ...]

The session simulates a cluster on small data: automatic broadcast joins are disabled, and the adaptive
query execution (AQE) thresholds for splitting skewed partitions are scaled down. Forced skew join
optimization is disabled, as it is in a default session.
"""

import json
import re
import sys
import tempfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from stowledger.plans.index import get_all_plans
from stowledger.session import build_session

MIN_ROWS_IN_TASK = 3000
MAX_TASK_FRACTION = 0.17


def main(data_dir: str, *patterns: str) -> None:
    event_log_dir = Path(tempfile.mkdtemp(prefix="run-"))
    spark = build_session(
        "skew",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "12g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms6g",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.scheduler.listenerbus.eventqueue.capacity": "500000",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxPlanStringLength": "200",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.shuffle.compress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    plans = {
        name: plan
        for name, plan in get_all_plans().items()
        if re.fullmatch("|".join(patterns) or ".*", name)
    }

    def run_plan(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        plans[name](spark, data_dir).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_plan, plans))
    spark.stop()
    report_skew(next(event_log_dir.glob("local-*")))


def report_skew(event_log_path: Path) -> None:
    stage_info = {}
    task_counts_by_stage = defaultdict(list)
    for line in event_log_path.open():
        if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
            event = json.loads(line)
            rdds = [rdd for rdd in event["Stage Info"]["RDD Info"] if "Scope" in rdd]
            scopes = {json.loads(rdd["Scope"])["name"].split(" (")[0] for rdd in rdds}
            stage_info[event["Stage Info"]["Stage ID"]] = (
                event["Properties"].get("query", "?"),
                sorted(scopes),
            )
        elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            if metrics := event.get("Task Metrics"):
                records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
                task_counts_by_stage[event["Stage ID"]].append(
                    (
                        records_read,
                        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    )
                )
    for stage_id, task_counts in sorted(
        task_counts_by_stage.items(), key=lambda item: (stage_info[item[0]][0], item[0])
    ):
        query, operators = stage_info[stage_id]
        for operation, row_counts in zip(("reads", "writes"), zip(*task_counts)):
            if max(row_counts) >= MIN_ROWS_IN_TASK and max(row_counts) > max(
                MAX_TASK_FRACTION, 1.6 / len(task_counts)
            ) * sum(row_counts):
                skew_summary = f"1 of {len(task_counts)} tasks {operation} {max(row_counts)} of {sum(row_counts)} rows"
                print(f"{query}: stage {stage_id}, {skew_summary} {operators}")
    print(f"{len(task_counts_by_stage)} stages checked")


if __name__ == "__main__":
    main(*sys.argv[1:])
