from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from stowledger.llm import hot_keys
from stowledger.llm.hot_keys import salted_lookup
from stowledger.operators.joins import lookup
from tests.support.compare import collect_sorted_rows


@pytest.fixture(autouse=True)
def no_help_from_spark(configured):
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def create_skewed_df(spark, num_rows):
    """Return skewed rows and a lookup table. A third have key 0; null and the unmatched key 1 are also frequent."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL WHEN id % 7 = 1 THEN 1 ELSE id END AS key"
    df = spark.range(num_rows).selectExpr("id", key_expr)
    return df, df.select("key").distinct().filter("NOT key % 5 <=> 1").selectExpr(
        "key", "explode(array(1, 2)) AS n"
    )


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [0, 30, 3000])
def test_salted_join_matches_unsalted_join(spark, how, size):
    skewed_df, lookup_df = create_skewed_df(spark, size)
    salted_df = salted_lookup(skewed_df, lookup_df, "key", how)
    unsalted_df = lookup(skewed_df, lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert Counter(collect_sorted_rows(salted_df)) == Counter(
        collect_sorted_rows(unsalted_df)
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    skewed_df, lookup_df = create_skewed_df(spark, 3 * hot_keys.SAMPLE_ROWS)
    assert max_partition_fraction(lookup(skewed_df, lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(salted_lookup(skewed_df, lookup_df, "key")) < 1 / 6
