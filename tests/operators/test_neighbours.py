import random

import pytest

from hopweave.operators.cohesion import core_numbers, triangle_counts
from hopweave.operators.requests import price_short_routes
from hopweave.operators.similarity import similar_vertices
from hopweave.operators.suggestions import suggest_neighbours
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table, graph_from, random_disjoint_graphs

# Enumerating all neighbour pairs of a hub with this degree would produce billions of rows.
HUB_NEIGHBOUR_COUNT = 60_000


@pytest.mark.parametrize("hub_degree, leading_hubs", [(1, 2), (12, 8)])
def test_suggestions_are_exact_regardless_of_hub_threshold(
    spark, monkeypatch, hub_degree, leading_hubs
):
    monkeypatch.setattr("hopweave.operators.suggestions.LEADING_HUBS", leading_hubs)
    rng = random.Random(hub_degree)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(150)]
    edges += [(hub, rng.randrange(150)) for hub in (0, 1, 70, 149) for _ in range(70)]
    result_df = suggest_neighbours(edge_table(spark, edges), hub_degree=hub_degree)
    assert_rows(result_df, brute.suggestions(brute.neighbours(edges)))


def test_suggestions_with_high_degree_hub(spark):
    result_df = suggest_neighbours(
        spark.range(HUB_NEIGHBOUR_COUNT).selectExpr("-1L AS src", "id AS dst"), k=2
    )
    expected = [
        (1, 0, HUB_NEIGHBOUR_COUNT - 1),
        (1, 1, 1),
        (2, 1, HUB_NEIGHBOUR_COUNT - 2),
        (2, 2, 2),
    ]
    assert_rows(
        result_df.filter("mutual = 1").groupBy("position", "candidate").count(),
        expected,
    )


def test_triangle_counts_of_large_wheel_graph(spark):
    wheel_df = spark.range(HUB_NEIGHBOUR_COUNT).selectExpr(
        f"stack(2, -1L, id, id, (id + 1) % {HUB_NEIGHBOUR_COUNT}) AS (src, dst)"
    )
    assert_rows(
        triangle_counts(wheel_df).groupBy("degree", "triangles").count(),
        [(3, 2, HUB_NEIGHBOUR_COUNT), (HUB_NEIGHBOUR_COUNT, HUB_NEIGHBOUR_COUNT, 1)],
    )


def test_short_routes_through_two_high_degree_hubs(spark):
    edges_df = spark.range(HUB_NEIGHBOUR_COUNT).selectExpr(
        "stack(3, id, -1L, 1, -1L, -2L, 2, -2L, id, 4) AS (src, dst, weight)"
    )
    requests_df = spark.range(HUB_NEIGHBOUR_COUNT).selectExpr(
        "id AS request_id", "id AS src", f"(id + 1) % {HUB_NEIGHBOUR_COUNT} AS dst"
    )
    assert_rows(
        price_short_routes(edges_df, requests_df).groupBy("cost", "hops").count(),
        [(7, 3, HUB_NEIGHBOUR_COUNT)],
    )


def test_core_numbers_of_random_graphs(spark):
    edges = random_disjoint_graphs(seed=6)
    expected = brute.core_numbers(brute.neighbours(edges))
    assert_rows(core_numbers(edge_table(spark, edges)).drop("degree"), expected.items())


def test_many_identical_neighbour_sets_produce_no_duplicate_pairs(spark):
    edges = [(src, dst) for src in range(500) for dst in range(-5, 0)] + [(499, -6)]
    result_df = (
        similar_vertices(graph_from(spark, edges))
        .filter("id_a < id_b")
        .groupBy("similarity")
        .count()
    )
    assert_rows(result_df, [(1.0, 499 * 498 // 2), (5 / 6, 499)])


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(8)
    edges = [
        (src, dst)
        for src in range(150)
        for dst in rng.sample(range(11), rng.randint(3, 11))
    ]
    expected = brute.similar_pairs(edges, threshold)
    assert {threshold, 1.0} <= {similarity for _, _, similarity in expected}
    assert_rows(similar_vertices(graph_from(spark, edges), threshold), expected)
