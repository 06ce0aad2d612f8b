import pytest

from hopweave import (
    Graph,
    NotConvergedError,
    converged_pagerank,
    pagerank,
    stable_ranking,
)
from hopweave.operators import pagerank as ranking
from hopweave.operators.resumable import continue_pagerank, read_saved_pagerank
from hopweave.plans.scratch import small_table
from hopweave.sources.store import VersionedTable
from tests.support import brute
from tests.support.checks import assert_close, assert_rows, rows
from tests.support.graphs import edge_table, graph_from, random_disjoint_graphs

MULTIGRAPH_EDGES = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (1, 1), (4, 0)]


@pytest.fixture
def circle(spark):
    """Return a seven-vertex graph where g is isolated, d and f tie, and b and c oscillate in rank order."""
    edges = [tuple(pair) for pair in ("ab", "bc", "cb", "fc", "ef", "ed", "da", "ae")]
    vertices_df = small_table(spark, [(vertex,) for vertex in "abcdefg"], "id string")
    return Graph(vertices_df, small_table(spark, edges, "src string, dst string"))


@pytest.mark.parametrize(
    "iterations, expected",
    [
        (0, [1.0] * 7),
        (1, [1.138211, 1.621951, 2.105691, 0.654472, 0.654472, 0.654472, 0.170732]),
        (10, [0.448512, 2.702522, 2.666788, 0.325049, 0.361349, 0.325049, 0.170732]),
    ],
)
def test_known_ranks(circle, iterations, expected):
    assert_rows(
        pagerank(circle, iterations).selectExpr("id", "round(pagerank, 6)"),
        zip("abcdefg", expected),
    )


def test_parallel_edges_and_self_loops_contribute_to_rank(spark):
    ranks_df = pagerank(graph_from(spark, MULTIGRAPH_EDGES)).selectExpr(
        "id", "round(pagerank, 6)"
    )
    assert_rows(ranks_df, enumerate([1.064810, 1.566471, 1.261673, 0.825471, 0.281576]))


def test_ignores_edges_to_unknown_vertices(spark):
    graph = Graph(spark.range(1, 3), edge_table(spark, [(1, 2), (1, 9)]))
    assert_close(pagerank(graph, 1), brute.pagerank([1, 2], [(1, 2)], 1).items())


def test_stable_ranking_stops_at_first_repeated_order(circle):
    actual = sorted(rows(stable_ranking(circle)))
    assert [(vertex, iterations) for _, vertex, _, iterations in actual] == [
        (vertex, 13) for vertex in "cbaedfg"
    ]


def test_stable_ranking_raises_when_not_converged(circle):
    with pytest.raises(NotConvergedError):
        stable_ranking(circle, max_iterations=3)


@pytest.mark.parametrize("options", [{"reset": 0}, {"reset": 1.5}, {"iterations": -1}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        pagerank(graph_from(spark, MULTIGRAPH_EDGES), **options)


def test_converges_on_closed_cycles_and_long_chain_from_cold_and_warm_start(spark):
    edges = (
        random_disjoint_graphs(seed=1)
        + [(vertex, vertex - 1) for vertex in range(-1, -40, -1)]
        + [(-40, -38)]
    )
    expected = brute.pagerank(brute.ends(edges), edges, iterations=300)
    cold_start_df = converged_pagerank(graph_from(spark, edges), tolerance=0.01)
    assert_close(cold_start_df.select("id", "pagerank"), expected.items(), rel=0.01)
    warm_start_df = converged_pagerank(
        graph_from(spark, edges), tolerance=0.01, start=cold_start_df, max_iterations=5
    )
    assert_close(warm_start_df.select("id", "pagerank"), expected.items(), rel=0.01)


def test_resume_ignores_incomplete_checkpoint(spark, tmp_path):
    graph = graph_from(spark, MULTIGRAPH_EDGES)
    assert (
        continue_pagerank(graph, VersionedTable(spark, str(tmp_path)), 4, save_every=2)
        == 4
    )
    (success_marker,) = tmp_path.glob("v0000000004-*/_SUCCESS")
    success_marker.unlink()

    checkpoint_table = VersionedTable(spark, str(tmp_path))
    assert continue_pagerank(graph, checkpoint_table, 5) == 3
    assert continue_pagerank(graph, checkpoint_table, 5) == 0
    assert_close(
        read_saved_pagerank(checkpoint_table),
        brute.pagerank(range(5), MULTIGRAPH_EDGES, 5).items(),
    )


def test_topics_are_ranked_in_batches(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TOPICS_PER_RUN", 2)
    seeds_by_topic = {"x": {0}, "y": {0, 3}, "z": {4}}
    labels = [
        (vertex, topic) for topic in seeds_by_topic for vertex in seeds_by_topic[topic]
    ]
    labels_df = small_table(spark, labels, "id bigint, topic string")
    expected = [
        (vertex, topic, rank)
        for topic in seeds_by_topic
        for vertex, rank in brute.pagerank(
            range(5), MULTIGRAPH_EDGES, 2, anchors=seeds_by_topic[topic]
        ).items()
    ]
    assert_close(
        ranking.topic_pagerank(
            graph_from(spark, MULTIGRAPH_EDGES), labels_df, iterations=2
        ),
        expected,
    )
