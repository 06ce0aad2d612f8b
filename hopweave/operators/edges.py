"""Reshaping edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_edges(edges: DataFrame, relationship: str) -> DataFrame:
    """Add a constant ``relationship`` column to the edges."""
    return edges.withColumn("relationship", F.lit(relationship))


def explode_endpoints(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each edge into one row per endpoint, with the endpoint as ``id`` plus any ``extra_columns``."""
    return edges.selectExpr("explode(array(src, dst)) AS id", *extra_columns)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    rename_map = {"src": "dst", "dst": "src"}
    return edges.toDF(*(rename_map.get(name, name) for name in edges.columns)).select(
        *edges.columns
    )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with ``forward`` true for the original and false for the reverse."""
    attributes = [f"`{name}`" for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)", *attributes
    )


def canonicalize_edges(
    edges: DataFrame, col_a: str, col_b: str, *extra_columns: str
) -> DataFrame:
    """Select the smaller of ``col_a`` and ``col_b`` as ``src``, the larger as ``dst``, and any ``extra_columns``."""
    return edges.selectExpr(
        f"least({col_a}, {col_b}) AS src",
        f"greatest({col_a}, {col_b}) AS dst",
        *extra_columns,
    )


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with ``src < dst``, dropping self-loops and null endpoints."""
    return canonicalize_edges(edges.filter("src <> dst"), "src", "dst").distinct()


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Aggregate parallel edges into one row per ``(src, dst)``, dropping self-loops.

    Each row has ``edge_count``, ``min_weight``, ``total_weight`` and ``two_way``. Both directions of a
    pair are aggregated in one group, which avoids a self-join to find the reverse edge.
    """

    def build_direction_expr(src: str, dst: str, condition: str) -> str:
        return f"""named_struct(
            'src', {src}, 'dst', {dst},
            'edge_count', count_if({condition}),
            'min_weight', min(weight) FILTER (WHERE {condition}),
            'total_weight', sum(weight) FILTER (WHERE {condition}),
            'two_way', count_if({condition}) < count(1))"""

    low_to_high = build_direction_expr("low", "high", "src < dst")
    high_to_low = build_direction_expr("high", "low", "src > dst")
    return (
        edges.filter("src <> dst")
        .selectExpr(
            "src",
            "dst",
            "weight",
            "least(src, dst) AS low",
            "greatest(src, dst) AS high",
        )
        .groupBy("low", "high")
        .agg(F.expr(f"array({low_to_high}, {high_to_low}) AS directions"))
        .selectExpr("inline(directions)")
        .filter("edge_count > 0")
    )
