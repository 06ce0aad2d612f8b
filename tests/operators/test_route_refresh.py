from hopweave.operators.route_upkeep import refresh_routing_table, routing_table
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import large_weighted_network, edge_table
from tests.support.traffic import track_checkpoint_shuffles


def test_large_refresh_shuffles_fewer_rows_than_edges(spark, monkeypatch):
    old_edges = large_weighted_network(seed=3)
    new_edges = old_edges[4000:] + [
        (dst, src, weight) for src, dst, weight in old_edges[:2000]
    ]
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    stored = routing_table(edge_table(spark, old_edges), 1)
    refreshed = refresh_routing_table(stored, edge_table(spark, new_edges), 1)
    assert_rows(refreshed.select("id", "cost"), brute.costs(new_edges, 1).items())
    assert sum(shuffle_counts) < len(old_edges)
