"""Graph cohesion metrics: triangle counting and k-core decomposition.

Both ignore edge direction, duplicate edges and self-loops, and exclude isolated vertices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.coding import simple_graph
from hopweave.operators.edges import to_bidirectional_edges, explode_endpoints
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency
from hopweave.plans.joins import lookup_ends
from hopweave.plans.scratch import materialize
from hopweave.plans.supersteps import Supersteps


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, triangles, clustering)``, where ``clustering`` is the local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint. This leaves hubs with almost no outgoing edges and
    bounds every out-degree by sqrt(2 * edge count), so the adjacency lists are small enough to intersect.
    """
    encoded = simple_graph(edges)
    degrees = materialize(
        explode_endpoints(encoded.edges).groupBy("id").agg(F.expr("count(1) AS degree"))
    )
    oriented_edges = materialize(
        lookup_ends(encoded.edges, degrees).selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS src",
            "if(src_degree <= dst_degree, dst, src) AS dst",
        )
    )
    out_neighbours = oriented_edges.groupBy(F.expr("src AS id")).agg(
        F.expr("collect_list(dst) AS above")
    )
    triangle_vertices = (
        lookup_ends(oriented_edges, out_neighbours)
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_above, dst_above)) AS apex"
        )
        .selectExpr("explode(array(src, dst, apex)) AS id")
    )
    counts = degrees.join(
        triangle_vertices.groupBy("id").agg(F.expr("count(1) AS triangles")),
        "id",
        "left",
    ).fillna(0)
    clustering = (
        "if(degree > 1, triangles / (0.5D * degree * (degree - 1)), 0D) AS clustering"
    )
    return encoded.attach(counts.selectExpr("*", clustering))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, core_number)``, where ``core_number`` is the largest k whose k-core contains the vertex.

    Estimates start at the degree. Each superstep lowers an estimate to the h-index of its neighbours: the
    largest k such that k neighbours have an estimate of at least k. Neighbours are pre-aggregated by estimate,
    so even a hub's window partition holds only one row per distinct estimate.
    """
    encoded = simple_graph(edges)
    message_aggs = [
        F.expr(f"count_if(NOT {IS_STATE_ROW}) AS neighbours"),
        F.expr(f"max({IS_STATE_ROW}) AS held"),
    ]
    h_index = "max(least(core_number, at_least))"
    update_aggs = [
        F.expr(f"{h_index} AS core_number"),
        F.expr(f"{h_index} < max(if(held, core_number, 0)) AS fell"),
    ]

    with Adjacency(
        to_bidirectional_edges(encoded.edges), degree=F.expr("count(1)")
    ) as adjacency:

        def update_estimates(state: DataFrame) -> DataFrame:
            return (
                adjacency.deliver(state, ["core_number"])
                .agg(*message_aggs)
                .selectExpr(
                    "*",
                    "sum(neighbours) OVER (PARTITION BY id ORDER BY core_number DESC) AS at_least",
                )
                .groupBy("id")
                .agg(*update_aggs)
            )

        degrees = materialize(adjacency.sources)
        estimates = degrees.selectExpr("id", "degree AS core_number")
        cores = Supersteps(estimates, update_estimates, adjacency.partitions).run_while(
            "fell"
        )
    return encoded.attach(degrees.join(cores.drop("fell"), "id"))
