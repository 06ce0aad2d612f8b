from hopweave.operators.bridges import bridges
from hopweave.plans.scratch import small_table
from tests.support import brute
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table, random_disjoint_graphs


def test_bridges_of_long_chain_long_cycle_star_and_random_graphs(spark):
    chain = [(vertex, vertex + 1) for vertex in range(10_000, 11_000)]
    cycle = [(20_000 + i, 20_000 + (i + 1) % 1000) for i in range(1000)]
    star = [(leaf, -1) for leaf in range(30_000, 30_500)]
    random_edges = random_disjoint_graphs(seed=3, islands=80)
    expected = brute.bridges(random_edges)
    expected += [(src, dst, src - 9_999, 11_001 - dst) for src, dst in chain]
    expected += [(-1, leaf, 500, 1) for leaf, _ in star]
    edges = chain + brute.reverse_edges(chain) + cycle + star + random_edges
    assert_rows(bridges(edge_table(spark, edges)), expected)


def test_handles_string_ids_duplicate_edges_self_loops_and_null_endpoints(spark):
    ignored_edges = [("d", "c"), ("d", "d"), ("d", None), (None, None)]
    edges_df = small_table(
        spark,
        [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), *ignored_edges],
        "src string, dst string",
    )
    assert_rows(bridges(edges_df), [("c", "d", 3, 1)])
