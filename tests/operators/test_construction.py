import pytest

from hopweave import Graph, MissingColumnError, property_graph, triplets, valued_graph
from hopweave.operators.coding import EncodedGraph, adjacency_lists, dense_index
from hopweave.plans.partitioning import session_settings
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows, rows
from tests.support.graphs import edge_table, graph_from


def test_key_columns_are_required(spark):
    edges_df = edge_table(spark, [(1, 2)])
    with pytest.raises(MissingColumnError, match="vertex table"):
        property_graph(spark.range(1).toDF("key"), edges_df)
    with pytest.raises(MissingColumnError, match="edge table"):
        Graph(spark.range(1), edges_df.drop("dst"))


def test_unknown_endpoints_are_added_or_ignored(spark):
    vertices_df = small_table(
        spark, [(1, 5), (1, 8), (2, None), (None, 3)], "id bigint, value int"
    )
    edges_df = edge_table(spark, [(1, 2), (1, 9), (None, 4)])
    assert_rows(
        valued_graph(vertices_df, edges_df, default=-1).vertices,
        [(1, 8, False), (2, None, False), (9, -1, True)],
    )
    assert_rows(property_graph(vertices_df, edges_df).resolved().edges, [(1, 2)])
    assert property_graph(vertices_df, edges_df).edges.count() == 3


def test_attributes_of_any_type_pass_through(spark):
    vertices_df = spark.range(2).selectExpr(
        "id", "map('k', id) AS tags", "array(struct(id)) AS nested"
    )
    edges_df = edge_table(spark, [(0, 1)]).selectExpr("*", "date'2024-02-29' AS since")
    (triplet,) = triplets(Graph(vertices_df, edges_df)).collect()
    assert (triplet.src.tags, triplet.dst.nested[0].id, str(triplet.edge.since)) == (
        {"k": 0},
        1,
        "2024-02-29",
    )


def test_subgraph(spark):
    graph = graph_from(spark, [(1, 2, 5), (2, 3, 5), (2, 1, 9)])
    assert_rows(graph.subgraph(vertices="id < 3").edges, [(1, 2, 5), (2, 1, 9)])
    assert_rows(graph.subgraph(edges="weight = 5").edges, [(1, 2, 5), (2, 3, 5)])


def test_encoding_preserves_string_id_order_across_partitions(spark):
    vertices_df = spark.range(300).selectExpr("string(id) AS id")
    edges_df = small_table(spark, [("7", "10"), ("7", "007")], "src string, dst string")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        encoded = EncodedGraph(Graph(vertices_df, edges_df))
    sorted_by_code = sorted(
        rows(encoded.decode(encoded.ids.selectExpr("id AS code", "id"), "id"))
    )
    assert [vertex_id for _, vertex_id in sorted_by_code] == sorted(
        map(str, range(300))
    )
    assert_rows(encoded.decode(encoded.edges, "src", "dst"), [("7", "10")])


def test_long_adjacency_list_is_assembled_from_chunks(spark):
    edges_df = edge_table(spark, [(0, dst) for dst in (11, 3, 3, 0, 7, 10, 2)])
    adjacency_df = adjacency_lists(edges_df, dense_index(spark.range(12)), piece_size=3)
    assert_rows(
        adjacency_df,
        [(0, 0, "0 2 3 3 7 10 11")] + [(vertex, vertex, "") for vertex in range(1, 12)],
    )
