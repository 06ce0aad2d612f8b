import random

from hopweave import converged_pagerank
from tests.support import brute
from tests.support.checks import assert_close
from tests.support.graphs import graph_from
from tests.support.traffic import track_checkpoint_shuffles


def test_dense_iterations_shuffle_fewer_rows_than_edges(spark, monkeypatch):
    rng = random.Random(1)
    edges = [
        (rng.randrange(1400), int(1500 * rng.random() ** 2)) for _ in range(21_000)
    ]
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    actual = converged_pagerank(graph_from(spark, edges)).select("id", "pagerank")
    assert_close(
        actual,
        brute.pagerank(brute.ends(edges), edges, iterations=80).items(),
        rel=0.001,
    )
    assert sum(shuffle_counts[1:]) < len(edges)
