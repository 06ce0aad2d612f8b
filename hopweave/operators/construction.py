"""Building graphs from raw vertex and edge rows."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph, require_columns
from hopweave.operators.edges import explode_endpoints
from hopweave.plans.joins import lookup, lookup_ends


def deduplicate_vertices(vertex_rows: DataFrame) -> DataFrame:
    """Return one row per non-null ``id``, with the maximum non-null value of each attribute."""
    require_columns(vertex_rows, ["id"], "the vertex table")
    valid_rows = vertex_rows.filter("id IS NOT NULL")
    max_aggs = [F.max(name).alias(name) for name in vertex_rows.columns if name != "id"]
    return (
        valid_rows.groupBy("id").agg(*max_aggs) if max_aggs else valid_rows.distinct()
    )


def property_graph(vertex_rows: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph from the deduplicated ``vertex_rows``. All edges are kept, including dangling ones."""
    return Graph(deduplicate_vertices(vertex_rows), edges)


def valued_graph(vertex_rows: DataFrame, edges: DataFrame, default: Any = 1) -> Graph:
    """Build a graph with vertices ``(id, value, added)``, in which every edge endpoint is a vertex.

    An id in ``vertex_rows`` keeps its maximum value, or null if it has none. An endpoint missing from
    ``vertex_rows`` is flagged as ``added`` and gets the value ``default``.
    """
    require_columns(vertex_rows, ["id", "value"], "the vertex table")
    edges = _drop_null_endpoints(edges)
    listed_vertices = vertex_rows.filter("id IS NOT NULL").selectExpr(
        "id", "value", "false AS added"
    )
    all_rows = listed_vertices.unionByName(
        explode_endpoints(edges, "true AS added"), allowMissingColumns=True
    )
    vertices = all_rows.groupBy("id").agg(
        F.when(F.min("added"), F.lit(default)).otherwise(F.max("value")).alias("value"),
        F.min("added").alias("added"),
    )
    return Graph(vertices, edges, complete=True)


def graph_of_edges(edges: DataFrame, *vertex_dfs: DataFrame) -> Graph:
    """Build a graph whose vertices are the endpoints of ``edges`` plus the ids in any ``vertex_dfs``."""
    edges = _drop_null_endpoints(edges)
    ids = explode_endpoints(edges)
    for vertex_df in vertex_dfs:
        ids = ids.union(vertex_df.select("id").filter("id IS NOT NULL"))
    return Graph(ids.distinct(), edges, complete=True)


def flag_resolved(graph: Graph) -> DataFrame:
    """Return all edges with a ``resolved`` flag that is true when both endpoints are vertices."""
    joined = lookup_ends(
        graph.edges, graph.vertices.selectExpr("id", "true AS known"), "left"
    )
    return joined.select(
        *graph.edges.columns,
        F.expr("coalesce(src_known AND dst_known, false) AS resolved"),
    )


def label_vertices(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``label`` column from ``labels(id, label)``, falling back to the ``id`` cast to a string."""
    labelled = lookup(df, labels.select("id", "label"), "id", "left")
    return labelled.withColumn("label", F.expr("coalesce(label, string(id))"))


def get_vertex_label(labels: DataFrame, vertex_id: Any) -> str:
    """Return the label of one vertex, falling back to its id as a string."""
    label = labels.filter(F.col("id") == vertex_id).agg(F.max("label")).first()[0]
    return str(vertex_id) if label is None else label


def summary_graph(
    graph: Graph, name: str, group_key: Column, *edge_attributes: str
) -> DataFrame:
    """Group the vertices by ``group_key`` and count the edges between the groups.

    Returns ``src_<name>``, ``dst_<name>``, the ``edge_attributes``, ``edge_count`` and ``pair_count``,
    the number of distinct ordered pairs of vertices.
    """
    pair_counts = graph.edges.groupBy("src", "dst", *edge_attributes).agg(
        F.expr("count(1) AS repeats")
    )
    return (
        lookup_ends(pair_counts, graph.vertices.select("id", group_key.alias(name)))
        .groupBy(f"src_{name}", f"dst_{name}", *edge_attributes)
        .agg(F.expr("sum(repeats) AS edge_count"), F.expr("count(1) AS pair_count"))
    )


def _drop_null_endpoints(edges: DataFrame) -> DataFrame:
    require_columns(edges, ["src", "dst"], "the edge table")
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")
