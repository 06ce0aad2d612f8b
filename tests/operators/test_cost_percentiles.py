from hopweave.operators.depots import cost_percentiles
from hopweave.plans.partitioning import fixed_partitioning
from tests.support.checks import assert_rows
from tests.support.traffic import collect_shuffle_metrics


def test_shuffled_sketch_count_does_not_grow_with_input_partitions(spark):
    costs_df = spark.range(2000, numPartitions=100).selectExpr(
        "id % 2 AS depot_id", "id div 2 + 1 AS cost"
    )
    with fixed_partitioning(spark, 4):
        result_df = cost_percentiles(costs_df, (50, 90))
        assert 0 < sum(collect_shuffle_metrics(result_df)) <= 2 * 24
    assert_rows(
        result_df,
        [(depot, pct, 1000, 10 * pct) for depot in (0, 1) for pct in (50, 90)],
    )
