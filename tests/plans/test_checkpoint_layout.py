from hopweave.plans.partitioning import fixed_partitioning
from hopweave.plans.scratch import checkpoint
from tests.support.traffic import collect_shuffle_metrics


def test_checkpoint_preserves_partitioning(spark):
    with fixed_partitioning(spark, 4):
        counts = (
            spark.range(100)
            .selectExpr("id div 4 AS id", "id % 2 AS layer")
            .groupBy("id", "layer")
            .count()
        )
        checkpointed = checkpoint(counts, ["id", "layer"]).frame
        assert checkpointed.columns == counts.columns
        assert (
            collect_shuffle_metrics(checkpointed.groupBy("id", "layer").sum("count"))
            == []
        )
