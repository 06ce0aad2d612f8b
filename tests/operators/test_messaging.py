from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopweave import (
    Graph,
    aggregate_messages,
    graph_max,
    propagate,
    propagate_max,
    update_vertices,
)
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table


def graph_with_values(spark, values, edges):
    return Graph(
        small_table(spark, list(values.items()), "id bigint, value bigint"),
        edge_table(spark, edges),
    )


def max_rules():
    return {
        "send": F.expr("CASE WHEN src.value > dst.value THEN src.value END"),
        "combine": F.max("msg"),
        "update": {"value": F.greatest("value", "msg")},
    }


@pytest.fixture
def loop(spark):
    return graph_with_values(
        spark, {1: 9, 2: 1, 3: 6, 4: 8}, [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)]
    )


def test_max_value_propagates_to_all_vertices(loop):
    expected = [(1, 9), (2, 9), (3, 9), (4, 9)]
    assert_rows(propagate_max(loop), expected)
    assert_rows(propagate(loop, **max_rules()), expected)
    assert graph_max(loop) == 9


def test_superstep_reads_only_previous_state(loop):
    assert_rows(
        propagate(loop, **max_rules(), max_steps=1), [(1, 9), (2, 9), (3, 6), (4, 8)]
    )


def test_initial_message_is_sent_to_all_vertices(loop):
    assert_rows(
        propagate(loop, **max_rules(), max_steps=0, initial=F.lit(7)),
        [(1, 9), (2, 7), (3, 7), (4, 8)],
    )


def test_propagation_follows_edge_direction_and_ignores_unknown_endpoints(spark):
    graph = graph_with_values(
        spark,
        {1: 5, 2: 7, 3: 0},
        [(1, 3), (2, 3), (2, 9), (9, 1), (None, 1), (2, None)],
    )
    assert_rows(propagate_max(graph), [(1, 5), (2, 7), (3, 7)])
    assert_rows(propagate(graph, **max_rules()), [(1, 5), (2, 7), (3, 7)])


def test_propagation_converges_on_long_chain(spark):
    chain = graph_with_values(
        spark,
        {vertex: -vertex for vertex in range(31)},
        [(vertex, vertex + 1) for vertex in range(30)],
    )
    assert_rows(propagate(chain, **max_rules()), [(vertex, 0) for vertex in range(31)])


def test_parallel_hub_edges_each_send_one_message(spark):
    edges = [(0, vertex % 7, 2) for vertex in range(20)] + [
        (vertex % 5, 0, 3) for vertex in range(20)
    ]
    expected = dict.fromkeys(range(7), 1)
    for _ in range(2):
        message_sums = Counter()
        for src, dst, weight in edges:
            message_sums[dst] += expected[src] * weight
        expected |= message_sums
    graph = graph_with_values(spark, dict.fromkeys(range(7), 1), edges)
    result_df = propagate(
        graph,
        F.expr("src.value * edge.weight"),
        F.sum("msg"),
        {"value": F.col("msg")},
        max_steps=2,
    )
    assert_rows(result_df, expected.items())


def test_messages_are_combined_with_custom_aggregations(loop):
    result_df = aggregate_messages(
        loop,
        F.expr("nullif(dst.value - src.value, 5)"),
        {"gaps": F.sort_array(F.collect_list("msg"))},
    )
    assert_rows(result_df, [(1, (3,)), (2, (-8,)), (4, (2, 7))])


def test_updates_only_vertices_that_receive_messages(spark, loop):
    messages_df = small_table(
        spark, [(1, 3), (1, 4), (2, None), (77, 0)], "id bigint, msg int"
    )
    updated_df = update_vertices(
        loop.vertices, messages_df, {"total": F.sum("msg")}, {"value": F.col("total")}
    )
    assert_rows(updated_df, [(1, 7), (2, 1), (3, 6), (4, 8)])
    with pytest.raises(ValueError, match="only attributes"):
        update_vertices(
            loop.vertices, messages_df, {"total": F.sum("msg")}, {"id": F.col("total")}
        )
