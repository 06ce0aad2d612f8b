from hopweave import connected_components, strong_components
from hopweave.operators.spanning import minimum_spanning_forest
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table, graph_from, random_disjoint_graphs


def as_rows(components):
    return [(vertex, *component) for vertex, component in components.items()]


def test_long_chain_does_not_require_one_superstep_per_edge(spark):
    edges = random_disjoint_graphs(seed=2) + [
        (-vertex, -vertex - 1) for vertex in range(1, 3000)
    ]
    assert_rows(
        connected_components(graph_from(spark, edges)),
        as_rows(brute.components(brute.ends(edges), edges)),
    )


def test_strong_components_of_random_graphs_and_chain_of_cycles(spark):
    edges = random_disjoint_graphs(seed=3)
    edges += [(-vertex, -vertex - 1) for vertex in range(1, 12)]
    edges += [(-vertex - 1, -vertex) for vertex in range(1, 12, 2)]
    result_df = strong_components(graph_from(spark, edges)).drop("closed")
    assert_rows(result_df, as_rows(brute.strong_components(brute.ends(edges), edges)))


def test_spanning_forest_with_ties_and_chain_of_increasing_weights(spark):
    edges = random_disjoint_graphs(seed=4, weights=[-1, 0, 1, 1, None]) + [
        (-i, -i - 1, i) for i in range(1, 500)
    ]
    assert_rows(
        minimum_spanning_forest(edge_table(spark, edges)), brute.spanning_forest(edges)
    )
