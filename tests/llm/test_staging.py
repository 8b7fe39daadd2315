from pathlib import Path

import pyarrow as pa

from stowledger.llm.staging import workspace
from stowledger.session import run_concurrently
from tests.support.compare import collect_sorted_rows


def test_workspace_limits_batch_size_and_cleans_up_files_and_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    original_conf = spark.conf.getAll
    input_df = spark.range(30, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000)"
    )
    with workspace(spark, "test") as materialize:
        staged_dfs = run_concurrently(
            spark,
            [lambda: materialize(input_df.mapInArrow(get_batch_sizes, "size bigint"))]
            * 3,
        )
        assert all(max(collect_sorted_rows(df))[0] < 10 * 2**20 for df in staged_dfs)
        files = [
            Path(uri.removeprefix("file:"))
            for df in staged_dfs
            for uri in df.inputFiles()
        ]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and spark.conf.getAll == original_conf
