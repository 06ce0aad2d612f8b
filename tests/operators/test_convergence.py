from hopweave import converged_pagerank
from tests.support import brute
from tests.support.checks import assert_close
from tests.support.graphs import graph_from
from tests.support.traffic import track_checkpoint_shuffles


def test_converged_ranks_are_not_shuffled_while_chain_converges(spark, monkeypatch):
    cycle = [(vertex, (vertex + 1) % 1000) for vertex in range(1000)]
    edges = cycle + [(vertex, vertex - 1) for vertex in range(-1, -10, -1)]
    shuffle_records = track_checkpoint_shuffles(monkeypatch)
    result_df = converged_pagerank(graph_from(spark, edges)).select("id", "pagerank")
    assert_close(
        result_df,
        brute.pagerank(brute.ends(edges), edges, iterations=20).items(),
        rel=0.001,
    )
    assert 0 < sum(shuffle_records[1:]) < len(cycle)
