"""Vertex degree statistics for graph profiling and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.plans.joins import lookup, lookup_ends

# Unpivot each edge into two rows: its source (outgoing) and its destination (incoming).
_STACK_ENDPOINTS_EXPR = "stack(2, src, true, dst, false) AS (id, outgoing)"


def edge_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, in_degree, out_degree)`` for every edge endpoint. A self-loop counts towards both degrees."""
    return (
        edges.selectExpr(_STACK_ENDPOINTS_EXPR)
        .groupBy("id")
        .agg(
            F.expr("count_if(NOT outgoing) AS in_degree"),
            F.expr("count_if(outgoing) AS out_degree"),
        )
    )


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, in_degree, out_degree, referrers, targets)`` for every vertex.

    ``referrers`` and ``targets`` count distinct in- and out-neighbours, excluding the vertex itself.
    """
    ids = graph.vertices.select("id")
    pair_counts = lookup_ends(graph.edges.groupBy("src", "dst").count(), ids)
    endpoints = pair_counts.selectExpr(
        _STACK_ENDPOINTS_EXPR, "count", "src <> dst AS other"
    ).unionByName(ids, allowMissingColumns=True)
    return endpoints.groupBy("id").agg(
        F.expr("sum(if(NOT outgoing, count, 0)) AS in_degree"),
        F.expr("sum(if(outgoing, count, 0)) AS out_degree"),
        F.expr("count_if(other AND NOT outgoing) AS referrers"),
        F.expr("count_if(other AND outgoing) AS targets"),
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(direction, degree, vertex_count, at_least)`` for each observed in- and out-degree, including 0."""
    degrees = graph.vertices.select("id").join(
        edge_degrees(graph.resolved().edges), "id", "left"
    )
    histogram = (
        degrees.selectExpr(
            "stack(2, 'in', nvl(in_degree, 0), 'out', nvl(out_degree, 0)) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.expr("count(1) AS vertex_count"))
    )
    # The window partitions are small: a graph with E edges has at most about sqrt(2E) distinct degrees.
    return histogram.selectExpr(
        "*",
        "sum(vertex_count) OVER (PARTITION BY direction ORDER BY degree DESC) AS at_least",
    )


def missing_targets(graph: Graph) -> DataFrame:
    """Return ``(dst, link_count, referrers, first_referrer)`` for each destination missing from the vertex table.

    Only edges whose source is a vertex are counted.
    """
    ids = graph.vertices.select("id")
    dangling_edges = lookup(
        graph.edges.select("src", "dst"), ids.toDF("dst"), "dst", "left_anti"
    )
    pair_counts = lookup(
        dangling_edges.groupBy("src", "dst").count(), ids.toDF("src"), "src"
    )
    return pair_counts.groupBy("dst").agg(
        F.expr("sum(count) AS link_count"),
        F.expr("count(1) AS referrers"),
        F.expr("min(src) AS first_referrer"),
    )


def popular_targets(edges: DataFrame, min_support: float) -> DataFrame:
    """Return ``(dst, link_count, referrers)`` for destinations with at least a ``min_support`` fraction of the edges.

    A frequent-items sketch yields at most 1 / ``min_support`` candidates, and a second scan counts only
    those, so no edges are shuffled. ``referrers`` is a HyperLogLog estimate of the distinct source count.
    """
    candidates = edges.stat.freqItems(["dst"], min_support).first()[0]
    counts = (
        edges.select(
            F.when(F.col("dst").isin(candidates), F.col("dst")).alias("dst"), "src"
        )
        .groupBy("dst")
        .agg(
            F.expr("count(1) AS link_count"),
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(nvl2(dst, xxhash64(src), NULL), 12)) AS referrers"
            ),
        )
    )
    # The unpartitioned window is small: one row per candidate, plus one for all other destinations.
    with_total = counts.selectExpr("*", "sum(link_count) OVER () AS total")
    return with_total.filter(
        f"dst IS NOT NULL AND link_count >= {min_support!r}D * total"
    ).drop("total")
