from collections import Counter

from hopweave.operators.requests import edge_loads
from hopweave.plans.scratch import small_table
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import large_weighted_network, edge_table
from tests.support.traffic import track_checkpoint_shuffles


def test_edge_loads_on_large_network_shuffle_fewer_rows_than_edges(spark, monkeypatch):
    edges = large_weighted_network(seed=2)
    tree = brute.dijkstra(edges, 1)
    expected = Counter()
    request_pairs = [(1, vertex) for vertex in sorted(tree)[::30]] + [
        (1, 1),
        (1, 77),
        (1, None),
        (None, 2),
        (2, 0),
    ]
    for src, vertex in request_pairs:
        while src == 1 and vertex in tree and vertex != 1:
            expected[tree[vertex][2], vertex] += 1
            vertex = tree[vertex][2]
    request_rows = [
        (request_id, *endpoints) for request_id, endpoints in enumerate(request_pairs)
    ]
    requests_df = small_table(
        spark, request_rows, "request_id long, src long, dst long"
    )

    shuffle_records = track_checkpoint_shuffles(monkeypatch)
    result_df = edge_loads(edge_table(spark, edges), spark.range(1, 2), requests_df)
    assert_rows(result_df, [(*edge, count) for edge, count in expected.items()])
    assert sum(shuffle_records) < len(edges) / 2
