"""Find the maximum vertex value and propagate maxima along directed edges."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.relaxation import Relaxation
from hopweave.plans.adjacency import Adjacency


def graph_max(graph: Graph, column: str = "value") -> Any:
    """Return the maximum non-null vertex value, or None if there is none."""
    return graph.vertices.agg(F.max(column)).first()[0]


def max_value_vertices(graph: Graph, column: str = "value") -> DataFrame:
    """Return the vertices with the maximum non-null value."""
    return graph.vertices.filter(
        F.col(column) == graph.vertices.agg(F.max(column)).scalar()
    )


def propagate_max(graph: Graph, column: str = "value") -> DataFrame:
    """Return ``(id, value)`` with the maximum non-null value over each vertex and all vertices that can reach it."""
    with Adjacency(graph.bare().resolved().edges) as adjacency:
        seeds = graph.vertices.select("id", F.col(column).alias("value"))
        relaxation = Relaxation(adjacency, seeds, best="max").settle()
    return graph.vertices.select("id").join(relaxation.values, "id", "left")


def max_value_origin(graph: Graph, column: str = "value") -> DataFrame:
    """Return ``(id, value, origin_id, hops)`` with each propagated maximum of an integer column and its origin.

    The origin is the nearest vertex that started with the value. Ties in distance are broken by the
    smallest id.
    """
    # The bitwise complement reverses the order of integers and, unlike negation, cannot overflow.
    seeds = graph.vertices.filter(F.col(column).isNotNull()).selectExpr(
        "id",
        f"struct(~`{column}` AS complement, 0L AS distance, id AS origin) AS value",
    )
    message_expr = (
        "struct(value.complement, value.distance + 1 AS distance, value.origin)"
    )
    with Adjacency(graph.bare().resolved().edges) as adjacency:
        relaxation = Relaxation(adjacency, seeds, message_expr).settle()
    origins = relaxation.values.selectExpr(
        "id",
        "~value.complement AS value",
        "value.origin AS origin_id",
        "value.distance AS hops",
    )
    return graph.vertices.select("id").join(origins, "id", "left")
