import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from hopweave import (
    Graph,
    NegativeCycleError,
    PredecessorCycleError,
    graph_of_edges,
    shortest_costs,
    shortest_path_tree,
    shortest_paths,
    trace_paths,
)
from hopweave.operators import depots, shortest
from hopweave.operators.route_upkeep import (
    negative_cycles,
    refresh_routing_table,
    routing_table,
)
from hopweave.plans.scratch import small_table
from tests.support import brute
from tests.support.checks import assert_rows, rows
from tests.support.graphs import edge_table, graph_from, random_disjoint_graphs


def test_paths_are_updated_when_cheaper_route_is_found(spark):
    vertices = small_table(
        spark, list(enumerate("ABCDEF", 1)), "id bigint, label string"
    )
    edges = edge_table(
        spark,
        [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)],
    )
    actual = shortest_paths(Graph(vertices, edges), 1, stop="label")
    assert_rows(
        actual.selectExpr("label", "cost", "array_join(path, '')"),
        [
            ("A", 0, "A"),
            ("B", 4, "AB"),
            ("C", 2, "AC"),
            ("D", 9, "ACED"),
            ("E", 5, "ACE"),
            ("F", 20, "ACEDF"),
        ],
    )


@pytest.mark.parametrize(
    "edges, expected",
    [
        pytest.param(
            [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)],
            (4, 2, 2, 2),
            id="smallest predecessor",
        ),
        pytest.param(
            [(1, 2, 1), (2, 3, 1), (3, 5, 1), (1, 4, 2), (4, 5, 1)],
            (5, 3, 2, 4),
            id="fewest hops",
        ),
        pytest.param(
            [(1, 2, 0), (2, 3, 0), (3, 2, 0)], (3, 0, 2, 2), id="zero-weight cycle"
        ),
        pytest.param(
            [(1, 2, 1), (3, 1, 1), (3, 3, -1)],
            (3, None, None, None),
            id="unreachable negative cycle",
        ),
        pytest.param(
            [(1, 2, 2147483647), (2, 3, 1)],
            (3, 2147483648, 2, 2),
            id="cost beyond 32 bits",
        ),
        pytest.param(
            [(1, 2, 0), (1, 3, 1), (3, 2, -2)], (2, -1, 2, 3), id="negative weight"
        ),
    ],
)
def test_shortest_path_tree_contains_expected_row(spark, edges, expected):
    assert expected in rows(shortest_path_tree(graph_from(spark, edges), 1))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 8), st.integers(1, 8), st.integers(-1, 6)),
        min_size=8,
        max_size=20,
    )
)
def test_shortest_path_tree_matches_bellman_ford(spark, edges):
    edges = [(1, 2, 1), *edges]
    best_routes = brute.bellman_ford(edges, [1])
    if best_routes is None:
        with pytest.raises(NegativeCycleError):
            shortest_path_tree(graph_from(spark, edges), 1)
    else:
        expected = [
            (vertex, *best_routes.get(vertex, (None, None, None)))
            for vertex in brute.ends(edges)
        ]
        assert_rows(shortest_path_tree(graph_from(spark, edges), 1), expected)


def test_supports_string_ids_and_fractional_weights(spark):
    edge_rows = [("a", "b", 0.5), ("b", "c", 0.25), ("a", "c", 1.0)]
    edges = small_table(spark, edge_rows, "src string, dst string, weight double")
    expected = [
        ("a", 0.0, ("a",)),
        ("b", 0.5, ("a", "b")),
        ("c", 0.75, ("a", "b", "c")),
    ]
    assert_rows(shortest_paths(graph_of_edges(edges), "a"), expected)


def test_negative_cycle_is_detected_without_one_superstep_per_vertex(
    spark, monkeypatch
):
    monkeypatch.setattr(shortest, "FIRST_CYCLE_CHECK", 5)
    edges = [(1, 2, 1), (2, 3, -2), (3, 2, 1)] + [
        (3, leaf, 1) for leaf in range(10, 5000)
    ]
    with pytest.raises(NegativeCycleError, match="on the way to vertex"):
        shortest_costs(graph_from(spark, edges), 1)


def test_long_search_does_not_report_zero_weight_cycles_as_negative(spark, monkeypatch):
    monkeypatch.setattr(shortest, "FIRST_CYCLE_CHECK", 5)
    edges = [
        edge
        for vertex in range(12)
        for edge in [(vertex + 1, vertex, -1), (vertex, vertex + 1, 1)]
    ]
    assert_rows(
        shortest_costs(graph_from(spark, edges), 12),
        [(vertex, vertex - 12) for vertex in range(13)],
    )


def test_paths_are_traced_at_any_depth(spark):
    predecessors = [
        (0, None),
        *((vertex, vertex - 1) for vertex in range(1, 130)),
        (500, None),
        (600, 999),
        (601, 600),
    ]
    expected = [(vertex, 0, vertex, tuple(range(vertex + 1))) for vertex in range(130)]
    expected += [
        (500, 500, 0, (500,)),
        (600, 600, 0, (600,)),
        (601, 600, 1, (600, 601)),
    ]
    assert_rows(
        trace_paths(small_table(spark, predecessors, "id bigint, pred bigint")),
        expected,
    )


def test_predecessor_cycle_raises(spark):
    with pytest.raises(PredecessorCycleError, match="3 vertices"):
        trace_paths(
            small_table(
                spark,
                [(1, None), (2, 1), (3, 4), (4, 3), (5, 4)],
                "id bigint, pred bigint",
            )
        )


def test_depots_are_searched_in_batches(spark, monkeypatch):
    monkeypatch.setattr(depots, "DEPOTS_PER_RUN", 2)
    edges = [(0, 1, 1), (1, 2, 2), (2, 0, 4), (2, 3, 0)]
    expected = [
        (depot, *entry)
        for depot in range(3)
        for entry in brute.costs(edges, depot).items()
    ]
    assert_rows(depots.depot_costs(edge_table(spark, edges), spark.range(3)), expected)


def test_depot_search_rejects_negative_weights_instead_of_looping(spark):
    with pytest.raises(PySparkException, match="negative weight: -2"):
        depots.depot_costs(
            edge_table(spark, [(0, 1, 1), (1, 0, -2), (0, 2, None)]), spark.range(1)
        )


def test_routing_table_supports_repeated_refreshes(spark):
    rng = random.Random(3)

    def generate_random_edges(count):
        return [
            (rng.randrange(40), rng.randrange(40), rng.randrange(4))
            for _ in range(count)
        ]

    edges = generate_random_edges(150)
    table = routing_table(edge_table(spark, edges), 1)
    for _ in range(2):
        edges = rng.sample(edges, 110) + generate_random_edges(40)
        table = refresh_routing_table(table, edge_table(spark, edges), 1)
        assert_rows(table.select("id", "cost"), brute.costs(edges, 1).items())


def test_negative_cycles_in_random_graphs(spark):
    edges = random_disjoint_graphs(seed=5, weights=[-3, -1, 0, 1, 2, 4, 6])
    expected = brute.negative_cycles(edges)
    assert {row[3] for row in expected} == {True, False}
    assert_rows(negative_cycles(edge_table(spark, edges)), expected)
