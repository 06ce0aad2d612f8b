from hopweave import converged_pagerank
from tests.support import brute
from tests.support.checks import assert_close
from tests.support.graphs import graph_from
from tests.support.traffic import track_checkpoint_shuffles


def test_uniform_rank_error_is_corrected_without_messages(spark, monkeypatch):
    edges = [(vertex, (vertex + step) % 50) for vertex in range(50) for step in (1, 7)]
    shuffle_counts = track_checkpoint_shuffles(monkeypatch)
    actual = converged_pagerank(
        graph_from(spark, edges),
        start=spark.range(50).selectExpr("id", "3D AS raw_rank"),
    )
    assert_close(
        actual.select("id", "raw_rank"),
        brute.pagerank(range(50), edges).items(),
        rel=0.001,
    )
    assert shuffle_counts[1:] == [0]
