from hopweave.operators.route_variants import round_trip_costs
from hopweave.plans import partitioning, supersteps
from tests.support.checks import assert_rows
from tests.support.graphs import graph_from


def test_round_trip_uses_no_more_partitions_than_one_way_search(spark, monkeypatch):
    edges = [(0, leaf, 1) for leaf in range(1, 61)]
    partition_counts = set()

    def spy_fixed_partitioning(session, num_partitions):
        partition_counts.add(num_partitions)
        return partitioning.fixed_partitioning(session, num_partitions)

    monkeypatch.setattr(supersteps, "fixed_partitioning", spy_fixed_partitioning)
    monkeypatch.setattr(
        partitioning, "BYTES_PER_PARTITION", 10 * partitioning.MESSAGE_BYTES
    )
    with partitioning.session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        actual = round_trip_costs(graph_from(spark, edges), 0)
    assert_rows(actual, [(0, 0, 0)] + [(leaf, 1, None) for leaf in range(1, 61)])
    assert partition_counts == {6}
