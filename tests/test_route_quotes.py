from hopweave.plans.partitioning import fixed_partitioning, shuffle_partitions
from hopweave.plans.scratch import small_table
from hopweave.streaming.network import RouteQuotes
from tests.support.checks import assert_rows
from tests.support.traffic import collect_shuffle_metrics


def test_batch_lookup_does_not_shuffle_cost_table(spark, tmp_path):
    job = RouteQuotes(
        spark.range(1000).selectExpr("id % 2 AS depot_id", "id", "2 * id AS cost"),
        str(tmp_path),
    )
    batch_df = small_table(
        spark, [(1, 7), (1, 7), (0, 7), (0, None)], "depot_id bigint, dst bigint"
    )
    with fixed_partitioning(spark, shuffle_partitions(spark)):
        assert sum(collect_shuffle_metrics(job.costs_of(batch_df))) <= 4
    assert_rows(job.costs_of(batch_df), [(1, 7, 14)])
