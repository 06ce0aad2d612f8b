from hopweave.operators.depots import routing_tables
from hopweave.operators.shortest import build_min_weight_adjacency
from hopweave.plans import blocks
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import large_weighted_network, edge_table
from tests.support.traffic import track_checkpoint_shuffles


def expected_tables(edges, num_depots):
    return [
        (depot, vertex, *route)
        for depot in range(num_depots)
        for vertex, route in brute.dijkstra(edges, depot).items()
    ]


def test_dense_search_shuffles_fewer_rows_than_edges(spark, monkeypatch):
    edges = (
        large_weighted_network(seed=1)
        + [(2, 10, 1)]
        + [(vertex, vertex + 1, 1) for vertex in range(10, 25)]
    )
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    assert_rows(
        routing_tables(edge_table(spark, edges), spark.range(4)),
        expected_tables(edges, 4),
    )
    assert sum(shuffle_counts) < len(edges) / 2


def test_search_splits_skewed_hub_block(spark, monkeypatch):
    edges = [(0, leaf, leaf % 7) for leaf in range(2, 21_000)] + [(1, 0, 3), (5, 1, 0)]
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 4000)
    with build_min_weight_adjacency(edge_table(spark, edges)) as adjacency:
        assert (
            max(
                size
                for _, size in adjacency.blocks._edges.groupBy("piece")
                .sum("size")
                .collect()
            )
            < 6000
        )
    assert_rows(
        routing_tables(edge_table(spark, edges), spark.range(2)),
        expected_tables(edges, 2),
    )
