"""Minimum spanning forest using Borůvka's algorithm."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.coding import EncodedGraph
from hopweave.operators.components import group_nearby_vertices
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.edges import to_bidirectional_edges, canonicalize_edges
from hopweave.plans.joins import lookup_ends
from hopweave.plans.scratch import Saved, materialize, save


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the minimum spanning forest as ``(low_id, high_id, weight)``.

    Direction, self-loops and null weights are ignored. Ties are broken by ``low_id``, then ``high_id``,
    so the result is deterministic. In each iteration, every group of vertices selects its minimum-weight
    outgoing edge, and groups are merged along the selected edges.
    """
    encoded = EncodedGraph(
        graph_of_edges(
            edges.select("src", "dst", "weight").filter("weight IS NOT NULL")
        )
    )
    original_edge_expr = "struct(weight, least(src, dst) AS low_id, greatest(src, dst) AS high_id) AS original"
    cut_edges = _min_edge_per_pair(
        encoded.edges.selectExpr("src", "dst", original_edge_expr)
    )
    forest = [encoded.edges.selectExpr(original_edge_expr).limit(0)]
    while cut_edges.rows:
        min_edges = (
            to_bidirectional_edges(cut_edges.frame)
            .groupBy("src")
            .agg(F.expr("min(struct(original, dst)) AS best"))
        )
        selected_edges = materialize(
            min_edges.select("src", "best.dst", "best.original")
        )
        forest.append(selected_edges.select("original"))
        groups, _ = group_nearby_vertices(selected_edges)
        contracted = lookup_ends(cut_edges.frame, groups).selectExpr(
            "src_group AS src", "dst_group AS dst", "original"
        )
        previous = cut_edges
        cut_edges = _min_edge_per_pair(contracted)
        previous.discard()
    forest_edges = reduce(DataFrame.union, forest).select(
        "original.low_id", "original.high_id", "original.weight"
    )
    return encoded.decode(forest_edges.distinct(), "low_id", "high_id")


def _min_edge_per_pair(edges: DataFrame) -> Saved:
    pairs = canonicalize_edges(edges.filter("src <> dst"), "src", "dst", "original")
    return save(pairs.groupBy("src", "dst").agg(F.expr("min(original) AS original")))
