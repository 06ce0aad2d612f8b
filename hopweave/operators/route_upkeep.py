"""Incremental maintenance of shortest paths as edges change."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.components import strong_components
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.cost_search import CostSearch
from hopweave.operators.paths import find_roots
from hopweave.operators.relaxation import Relaxation
from hopweave.operators.route_variants import build_search_seed
from hopweave.operators.shortest import (
    ADD_WEIGHT,
    find_negative_cycle_descendants,
    build_min_weight_adjacency,
    resolve_predecessors,
    zero_cost,
)
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import materialize
from hopweave.plans.supersteps import STEPS_PER_CHECKPOINT


def routing_table(edges: DataFrame, source: Any) -> DataFrame:
    """Return ``(id, cost, pred)`` for each vertex reachable from ``source``. All weights must be non-negative."""
    with build_min_weight_adjacency(edges) as adjacency:
        search = CostSearch(
            adjacency, build_search_seed(edges, source), count_hops=True
        ).settle()
        return resolve_predecessors(adjacency, search.values).select(
            "id", "cost", "pred"
        )


def refresh_routing_table(
    stored: DataFrame, edges: DataFrame, source: Any
) -> DataFrame:
    """Incrementally update a ``routing_table`` to match ``edges``, handling both cost increases and decreases.

    A stored cost is retained if every edge on its route still exists and has not increased in weight. The
    search resumes from those costs, so its run time depends on how far the changes propagate.
    """
    tree_edges = lookup(
        stored, stored.selectExpr("id AS pred", "cost AS pred_cost"), "pred"
    )
    weights = edges.groupBy(F.expr("src AS pred"), F.expr("dst AS id")).agg(
        F.expr("min(weight) AS weight")
    )
    valid_edges = (
        tree_edges.join(weights, ["pred", "id"])
        .filter("pred_cost + weight <= cost")
        .select("id", "pred")
    )
    roots = find_roots(
        valid_edges.union(stored.filter("pred IS NULL").select("id", "pred"))
    )
    valid_routes = materialize(
        stored.join(roots.filter(F.col("root_id") == source), "id", "left_semi")
    )

    with build_min_weight_adjacency(edges) as adjacency:
        seeds = valid_routes.selectExpr("id", "cost AS value")
        search = CostSearch(adjacency, seeds, count_hops=True).settle()
        updated = resolve_predecessors(adjacency, search.values)
    stored_preds = valid_routes.selectExpr("id", "pred AS kept_pred")
    return updated.join(stored_preds, "id", "left").selectExpr(
        "id", "cost", "coalesce(pred, kept_pred) AS pred"
    )


def changed_costs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(id, old_cost, new_cost)`` for each id whose cost differs between two routing tables."""
    joined = before.selectExpr("id", "cost AS old_cost").join(
        after.selectExpr("id", "cost AS new_cost"), "id", "full"
    )
    return joined.filter("NOT (old_cost <=> new_cost)")


def negative_cycles(edges: DataFrame) -> DataFrame:
    """Detect negative cycles in each strongly connected component that contains a negative edge.

    Returns ``(component_id, component_size, negative_edges, negative_cycle)``. All such components are
    searched at once, from the sources of their negative edges. Those without a negative cycle converge.
    The others are removed from the search once their predecessor pointers form a cycle.
    """
    edges = edges.select("src", "dst", "weight").filter("weight IS NOT NULL")
    components = strong_components(graph_of_edges(edges), flag_closed=False)
    negative_edges = materialize(
        _intra_component_edges(edges.filter("weight < 0"), components)
    )
    candidates = materialize(
        negative_edges.groupBy("component_id", "component_size").agg(
            F.expr("count(1) AS negative_edges")
        )
    )
    seeds = negative_edges.select(
        F.expr("src AS id"), "component_id", zero_cost(edges).alias("value")
    ).distinct()

    confirmed = [candidates.select("component_id").limit(0)]
    search_edges = _intra_component_edges(
        edges, lookup(components, candidates.select("component_id"), "component_id")
    )
    with build_min_weight_adjacency(
        search_edges, ["component_id"], allow_negative=True
    ) as adjacency:
        # Every negative cycle has a start vertex whose prefix sums are all negative, so only negative costs matter.
        search = Relaxation(
            adjacency, seeds, ADD_WEIGHT, allowed=f"{ADD_WEIGHT} < 0", count_hops=True
        )
        next_check = 2 * STEPS_PER_CHECKPOINT
        while not search.advance().settled:
            if search.steps >= next_check:
                next_check *= 2
                confirmed.append(
                    materialize(
                        find_negative_cycle_descendants(search)
                        .select("component_id")
                        .distinct()
                    )
                )
                search.resume_from(
                    materialize(
                        lookup(search.state, confirmed[-1], "component_id", "left_anti")
                    )
                )
    flags = reduce(DataFrame.union, confirmed).selectExpr(
        "component_id", "true AS negative_cycle"
    )
    return candidates.join(flags, "component_id", "left").fillna(
        {"negative_cycle": False}
    )


def _intra_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the same component, along with that component's id and size."""
    return (
        lookup_ends(edges, components)
        .filter("src_component_id = dst_component_id")
        .selectExpr(
            "src",
            "dst",
            "weight",
            "src_component_id AS component_id",
            "src_component_size AS component_size",
        )
    )
