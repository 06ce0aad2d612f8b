import pytest
from pyspark.sql import functions as F

from hopweave.plans.joins import block_join, lookup, meeting_points
from hopweave.plans.partitioning import session_settings
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows, executed_plan

# Lower Spark's size thresholds so that small test tables are treated as large.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    facts = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_table = (
        spark.range(20_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    with session_settings(spark, LARGE_JOIN_SETTINGS):
        assert "skew=true" in executed_plan(
            lookup(facts, lookup_table, "key", how).groupBy("key").max()
        )
        assert "skew=true" not in executed_plan(
            facts.join(lookup_table, "key", how).groupBy("key").max()
        )


def test_null_join_keys_do_not_match(spark):
    facts = small_table(
        spark, [(None, "a"), (0, "b"), (1, "c")], "key bigint, fact string"
    )
    lookup_table = small_table(
        spark, [(None, "null"), (0, "zero")], "key bigint, name string"
    )
    assert_rows(
        lookup(facts, lookup_table, "key", "left"),
        [(None, "a", None), (0, "b", "zero"), (1, "c", None)],
    )


def test_block_join_distributes_large_group_across_partitions(spark):
    group = spark.range(2000).selectExpr("id div 2000 AS key", "id")
    pairs = block_join(group.toDF("key", "one"), group.toDF("key", "other"), "key")
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert pairs.columns == ["key", "one", "other"]
    assert sum(partition_sizes) == 2000**2
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_meeting_points_are_independent_of_join_order(spark):
    pairs = small_table(spark, [(1, 10), (2, 20), (1, 20), (3, 10)], "src int, dst int")
    left = small_table(
        spark, [(1, via) for via in range(9)] + [(2, 5)], "src int, via int"
    )
    right = small_table(
        spark, [(10, 3), (10, 99), (20, 4), (20, 5)], "dst int, via int"
    )
    assert_rows(
        meeting_points(pairs, left, right),
        [(1, 10, 3), (2, 20, 5), (1, 20, 4), (1, 20, 5)],
    )
