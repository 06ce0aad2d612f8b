"""Variants of the single-source shortest path problem. All weights must be non-negative."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hopweave.graph import Graph
from hopweave.operators.edges import to_bidirectional_edges
from hopweave.operators.relaxation import Relaxation
from hopweave.operators.shortest import (
    ADD_WEIGHT,
    build_min_weight_adjacency,
    require_non_negative_weights,
    source_seed,
    zero_cost,
)
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import top_per_group
from hopweave.plans.scratch import materialize, save, small_table
from hopweave.plans.supersteps import Supersteps

# Size of a message holding a single cost. Sizing tasks by this gives fewer tasks, and so fewer task reports.
BYTES_PER_COST = 64


def build_search_seed(edges: DataFrame, source: Any) -> DataFrame:
    """Build the ``(id, value)`` seed row for a search from ``source``, which reaches itself even without edges."""
    # Use a row: Catalyst would fold a literal into the first join and broadcast all the source's edges.
    vertex = small_table(
        edges.sparkSession,
        [(source,)],
        f"id {edges.schema['src'].dataType.simpleString()}",
    )
    return vertex.withColumn("value", zero_cost(edges))


def round_trip_costs(graph: Graph, source: Any) -> DataFrame:
    """Return ``(id, out_cost, back_cost)``, the minimum costs from ``source`` to each vertex and back.

    A cost is null if there is no route in that direction. Both searches run in the same supersteps.
    """
    seeds = source_seed(graph, source).selectExpr(
        "*", "explode(array(true, false)) AS forward"
    )
    edges = to_bidirectional_edges(graph.resolved().edges)
    with build_min_weight_adjacency(
        edges, ["forward"], message_bytes=BYTES_PER_COST
    ) as adjacency:
        search = Relaxation(adjacency, seeds, ADD_WEIGHT).settle()
    costs = search.values.groupBy("id").agg(
        F.expr("min(value) FILTER (WHERE forward) AS out_cost"),
        F.expr("min(value) FILTER (WHERE NOT forward) AS back_cost"),
    )
    return graph.vertices.select("id").join(costs, "id", "left")


def hop_limited_costs(edges: DataFrame, source: Any, max_hops: int) -> DataFrame:
    """Return ``(id, hops, cost)`` for each hop limit, 1 to ``max_hops``, at which a vertex's minimum cost improves."""
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    with build_min_weight_adjacency(edges) as adjacency:
        search = Relaxation(
            adjacency,
            build_search_seed(edges, source),
            ADD_WEIGHT,
            count_hops=True,
            keep_history=True,
        )
        improvements = [
            search.advance(1).state.filter("active") for _ in range(max_hops)
        ]
    return reduce(DataFrame.union, improvements).selectExpr(
        "id", "hops", "value AS cost"
    )


def bottleneck_capacities(edges: DataFrame, source: Any) -> DataFrame:
    """Return ``(id, capacity)`` for the widest path from ``source`` to every other reachable vertex.

    The capacity of a path is its minimum edge weight.
    """
    usable = edges.select("src", "dst", "weight").filter(
        F.col("weight").isNotNull() & (F.col("dst") != source)
    )
    seeds = (
        usable.filter(F.col("src") == source)
        .groupBy(F.expr("dst AS id"))
        .agg(F.expr("max(weight) AS value"))
    )
    with Adjacency(usable, weight=F.max("weight")) as adjacency:
        search = Relaxation(
            adjacency, seeds, "least(value, weight)", best="max"
        ).settle()
    return search.values.selectExpr("id", "value AS capacity")


def alternative_costs(edges: DataFrame, source: Any, k: int) -> DataFrame:
    """Return ``(id, position, cost)`` with the ``k`` lowest distinct route costs to each reachable vertex.

    Routes may repeat vertices and edges. With integer weights, each position takes one ordinary search: a vertex's
    next cost is an edge weight plus either a neighbour's already known cost or that neighbour's next cost.
    """
    if not isinstance(edges.select(zero_cost(edges)).schema[0].dataType, IntegralType):
        return _lowest_rounded_costs(edges, source, k)
    with Adjacency(
        require_non_negative_weights(edges).select("src", "dst", "weight"),
        kept=["weight"],
    ) as adjacency:
        search = Relaxation(
            adjacency, build_search_seed(edges, source), ADD_WEIGHT
        ).settle()
        known_costs = search.values.selectExpr("id", "array(value) AS costs")
        for _ in range(1, k):
            candidates = lookup(
                adjacency.follow(known_costs),
                search.values.toDF("dst", "latest"),
                "dst",
            )
            next_cost = F.expr(
                "min(array_min(filter(costs, cost -> cost + weight > latest)) + weight) AS value"
            )
            seeds = save(
                candidates.groupBy(F.expr("dst AS id")).agg(next_cost).dropna()
            )
            if not seeds.rows:
                break
            search = Relaxation(adjacency, seeds.frame, ADD_WEIGHT).settle()
            seeds.discard()
            joined = known_costs.join(search.values, "id", "left")
            known_costs = materialize(
                joined.selectExpr(
                    "id", "array_compact(array_append(costs, value)) AS costs"
                )
            )
    exploded = known_costs.selectExpr("id", "posexplode(costs) AS (slot, cost)").filter(
        f"slot < {k}"
    )
    return exploded.selectExpr("id", "slot + 1L AS position", "cost")


def _lowest_rounded_costs(edges: DataFrame, source: Any, k: int) -> DataFrame:
    """Find the ``k`` lowest floating-point costs in one search, since adding a weight can round two costs to one value.

    Only a vertex's ``k`` lowest costs, and the ``k`` lowest weights among parallel edges, can contribute
    to the ``k`` lowest costs of the next vertex.
    """
    distinct_edges = (
        require_non_negative_weights(edges).select("src", "dst", "weight").distinct()
    )
    top_k_edges = materialize(
        top_per_group(distinct_edges, ["src", "dst"], ["weight"], k).drop("position")
    )
    state = build_search_seed(edges, source).selectExpr(
        "id", "value AS cost", "true AS fresh"
    )
    group_keys = [F.expr(f"if({IS_STATE_ROW}, cost, cost + weight) AS cost")]
    is_new = F.expr(f"NOT max({IS_STATE_ROW}) AS fresh")

    with Adjacency(top_k_edges, kept=["weight"]) as adjacency:

        def step(state: DataFrame) -> DataFrame:
            return top_per_group(
                adjacency.deliver(state, group_keys, sends="fresh").agg(is_new),
                ["id"],
                ["cost"],
                k,
            )

        return (
            Supersteps(state, step, adjacency.partitions)
            .run_while("fresh")
            .select("id", "position", "cost")
        )


def busiest_destination(edges: DataFrame, other_than: Any) -> Any:
    """Return the id with the highest in-degree, excluding ``other_than``, or None. Ties go to the smallest id."""
    in_degrees = edges.filter(F.col("dst") != other_than).groupBy("dst").count()
    top_row = in_degrees.orderBy(F.desc("count"), "dst").first()
    return None if top_row is None else top_row.dst


def outage_costs(edges: DataFrame, source: Any, failed_id: Any) -> DataFrame:
    """Return ``(id, cost_before, cost_after)``, the minimum costs from ``source`` with and without ``failed_id``.

    There is a row for every other vertex reachable before the outage. Both searches run in the same supersteps.
    """
    flagged = require_non_negative_weights(edges).withColumn(
        "blocked", F.col("dst").eqNullSafe(F.lit(failed_id))
    )
    seeds = build_search_seed(edges, source).selectExpr(
        "*", "explode(array(false, true)) AS outage"
    )
    with Adjacency(
        flagged, weight=F.min("weight"), blocked=F.max("blocked")
    ) as adjacency:
        search = Relaxation(
            adjacency,
            seeds,
            ADD_WEIGHT,
            by=["outage"],
            allowed="NOT (outage AND blocked)",
        ).settle()
    return (
        search.values.filter(~F.col("id").eqNullSafe(F.lit(failed_id)))
        .groupBy("id")
        .agg(
            F.expr("min(value) FILTER (WHERE NOT outage) AS cost_before"),
            F.expr("min(value) FILTER (WHERE outage) AS cost_after"),
        )
    )
