"""Shortest paths from multiple source vertices, called depots. All weights must be non-negative.

``depots`` has one row per ``id``. A depot reaches itself at cost 0 even if it has no edges.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hopweave.operators.cost_search import CostSearch
from hopweave.operators.edges import reverse_edges
from hopweave.operators.relaxation import Relaxation
from hopweave.operators.shortest import (
    ADD_WEIGHT,
    build_min_weight_adjacency,
    zero_cost,
)
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import distinct_pages
from hopweave.plans.scratch import materialize, save
from hopweave.plans.supersteps import STEPS_PER_CHECKPOINT, Supersteps

DEPOTS_PER_RUN = 12

# Maximum number of quantile sketches per depot. A single task merges a depot's sketches, and the merge time grows
# much faster than the sketch count. This setting does not affect the rank error.
SKETCHES_PER_DEPOT = 24


def depot_costs(
    edges: DataFrame, depots: DataFrame, layers: Sequence[str] = ()
) -> DataFrame:
    """Return ``(depot_id, id, cost)`` with the minimum cost from each depot to each reachable vertex.

    The ``layers`` columns identify separate networks. They must be in both inputs and are included in the result.
    """
    results = [
        depots.select(
            F.expr("id AS depot_id"), zero_cost(edges).alias("cost"), "id", *layers
        ).limit(0)
    ]
    with build_min_weight_adjacency(edges, layers) as adjacency:
        for batch, batch_costs in _search_depot_batches(
            adjacency, depots, zero_cost(edges)
        ):
            cost_by_depot = F.map_from_arrays(
                F.lit(batch), F.array(*(f"value_{slot}" for slot in range(len(batch))))
            )
            results.append(batch_costs.select(F.explode(cost_by_depot), "id", *layers))
    return (
        reduce(DataFrame.union, results)
        .filter("cost IS NOT NULL")
        .select("depot_id", "id", "cost", *layers)
    )


def shortest_path_edges(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(depot_id, src, dst, cost, hops)`` for each edge on a shortest path from a depot.

    Paths are ranked by cost, then by hop count. ``cost`` and ``hops`` are measured from the depot to ``dst``.
    """
    results = [
        _zero_length_routes(edges, depots)
        .selectExpr("depot_id", "id AS src", "id AS dst", "cost", "hops")
        .limit(0)
    ]
    with build_min_weight_adjacency(edges) as adjacency:
        for batch, batch_costs in _search_depot_batches(
            adjacency, depots, zero_cost(edges), count_hops=True
        ):
            triplets = lookup(
                adjacency.follow(batch_costs),
                batch_costs.selectExpr("id AS dst", "struct(*) AS goal"),
                "dst",
            )
            on_path_template = (
                "value_{0} + weight = goal.value_{0} AND hops_{0} + 1 = goal.hops_{0}"
            )
            depot_structs = [
                F.struct(
                    F.when(F.expr(on_path_template.format(slot)), depot).alias(
                        "depot_id"
                    ),
                    F.expr(f"goal.value_{slot} AS cost"),
                    F.expr(f"goal.hops_{slot} AS hops"),
                )
                for slot, depot in enumerate(batch)
            ]
            path_edges = triplets.select(
                F.inline(F.array(*depot_structs)), F.expr("id AS src"), "dst"
            )
            results.append(materialize(path_edges.filter("depot_id IS NOT NULL")))
    return reduce(DataFrame.unionByName, results)


def routing_tables(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(depot_id, id, cost, hops, pred)`` for each vertex reachable from each depot.

    ``pred`` is the smallest predecessor id on any shortest path, and null for the depot itself.
    """
    by_destination = shortest_path_edges(edges, depots).groupBy(
        "depot_id", F.expr("dst AS id"), "cost", "hops"
    )
    reachable = by_destination.agg(F.expr("min(src) AS pred"))
    return reachable.unionByName(
        _zero_length_routes(edges, depots), allowMissingColumns=True
    )


def nearest_depot(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(id, depot_id, cost)`` with each reachable vertex's cheapest depot, breaking ties by smallest id."""
    seeds = depots.select(
        "id",
        F.struct(zero_cost(edges).alias("cost"), F.expr("id AS depot_id")).alias(
            "value"
        ),
    )
    with build_min_weight_adjacency(edges) as adjacency:
        search = Relaxation(
            adjacency, seeds, "struct(value.cost + weight AS cost, value.depot_id)"
        ).settle()
    return search.values.select("id", "value.depot_id", "value.cost")


def service_areas(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(depot_id, id, cost, served_by)`` for the vertices reachable within each depot's ``budget``.

    A null budget is unlimited. ``served_by`` counts the depots that serve the vertex. Each search stops at its budget.
    """
    seeds = depots.filter("budget IS NULL OR budget >= 0").select(
        "id",
        F.expr("id AS depot_id"),
        F.expr("coalesce(budget, -1) AS budget"),
        zero_cost(edges).alias("value"),
    )
    depot_sample = (
        seeds.select("id", "budget").distinct().limit(DEPOTS_PER_RUN + 1).collect()
    )
    with build_min_weight_adjacency(edges) as adjacency:
        if 0 < len(depot_sample) <= DEPOTS_PER_RUN:
            return _service_areas_wide(adjacency, seeds, depot_sample)
        within_budget = f"budget = -1 OR {ADD_WEIGHT} <= budget"
        areas = (
            Relaxation(
                adjacency,
                seeds,
                ADD_WEIGHT,
                by=["depot_id", "budget"],
                allowed=within_budget,
            )
            .settle()
            .values
        )
    depot_counts = areas.groupBy("id").agg(F.expr("count(1) AS served_by"))
    return lookup(areas, depot_counts, "id").selectExpr(
        "depot_id", "id", "value AS cost", "served_by"
    )


def cost_percentiles(
    costs: DataFrame, percents: tuple[int, ...], accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate cost percentiles per depot from the output of ``depot_costs``.

    Returns ``(depot_id, pct, reached, cost)``, with a rank error of at most 1 / ``accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    by_depot = costs.coalesce(SKETCHES_PER_DEPOT).groupBy("depot_id")
    summary = by_depot.agg(
        F.expr("count(1) AS reached"),
        F.lit(list(percents)).alias("pct"),
        F.percentile_approx("cost", fractions, accuracy).alias("cost"),
    )
    return summary.selectExpr(
        "depot_id", "reached", "inline(arrays_zip(pct, cost))"
    ).select("depot_id", "pct", "reached", "cost")


def depot_betweenness(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(id, betweenness)``: the fraction of shortest paths through a vertex, summed over depot-target pairs.

    Paths are ranked by cost, then by hop count. As in Brandes' algorithm, a forward pass counts the
    shortest paths from each depot, and a backward pass accumulates dependencies from each target.
    """
    path_edges = shortest_path_edges(edges, depots)
    path_counts = propagate_amounts(
        path_edges, depots.selectExpr("id AS depot_id", "id", "1D AS amount")
    )
    path_counts = path_counts.withColumnRenamed("received", "routes")
    dependencies = propagate_amounts(
        reverse_edges(path_edges),
        path_counts.selectExpr("depot_id", "id", "1 / routes AS amount"),
    )
    return (
        path_counts.join(dependencies, ["depot_id", "id"])
        .groupBy("id")
        .agg(F.expr("sum(routes * received) AS betweenness"))
    )


def propagate_amounts(dag_edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Propagate ``amounts(depot_id, id, amount)`` along every path in ``dag_edges(depot_id, src, dst)``.

    Each depot's edges must be acyclic. Returns ``(depot_id, id, received)`` with the total for each vertex
    that receives a message. Each superstep shuffles only the frontier, not the amounts already delivered.
    """
    results = []
    with Adjacency(dag_edges, ["depot_id"]) as adjacency:

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            frontiers = []
            for step in range(1, STEPS_PER_CHECKPOINT + 1):
                by_destination = adjacency.follow(frontier).groupBy(
                    F.expr("dst AS id"), "depot_id"
                )
                frontier = by_destination.agg(F.expr("sum(received) AS received"))
                frontiers.append(
                    frontier.withColumn("moving", F.lit(step == STEPS_PER_CHECKPOINT))
                )
            return reduce(DataFrame.union, frontiers)

        initial_state = amounts.selectExpr(
            "id", "depot_id", "amount AS received", "amount IS NOT NULL AS moving"
        )
        run = Supersteps(
            initial_state, expand_frontier, adjacency.partitions, keep_history=True
        )
        while not results or run.measured["moving"]:
            # Spark reuses a frontier's shuffle in later steps if the plan starts from a table, but not a checkpoint.
            saved_frontier = save(run.state.filter("moving").drop("moving"))
            run.state = saved_frontier.frame
            results.append(run.advance(1, moving=F.count_if("moving")).state)
            saved_frontier.discard()
    return (
        reduce(DataFrame.union, results)
        .groupBy("depot_id", "id")
        .agg(F.expr("sum(received) AS received"))
    )


def _service_areas_wide(
    adjacency: Adjacency, seeds: DataFrame, depots: Sequence[Row]
) -> DataFrame:
    """Compute service areas for a few ``depots(id, budget)``, searching in wide format with one column per depot."""
    seed_columns = []
    budget_conditions = []
    cost_structs = []
    for slot, (depot, budget) in enumerate(depots):
        name = f"value_{slot}"
        depot_id = F.lit(depot).cast(seeds.schema["id"].dataType)
        seed_columns.append(
            F.when(
                (F.col("id") == depot) & (F.col("budget") == budget), F.col("value")
            ).alias(name)
        )
        budget_expr = (
            f"CAST('{budget}' AS {seeds.schema['budget'].dataType.simpleString()})"
        )
        budget_conditions.append(
            "true" if budget == -1 else f"{ADD_WEIGHT} <= {budget_expr}"
        )
        cost_structs.append(
            F.struct(depot_id.alias("depot_id"), F.col(name).alias("cost"))
        )
    wide_costs = (
        Relaxation(
            adjacency,
            seeds.select("id", *seed_columns),
            ADD_WEIGHT,
            allowed=budget_conditions,
        )
        .settle()
        .values
    )
    served = wide_costs.select(
        "id",
        F.filter(F.array(*cost_structs), lambda entry: entry.cost.isNotNull()).alias(
            "costs"
        ),
    )
    areas = served.selectExpr("id", "bigint(size(costs)) AS served_by", "inline(costs)")
    return areas.select("depot_id", "id", "cost", "served_by")


def _zero_length_routes(edges: DataFrame, depots: DataFrame) -> DataFrame:
    return depots.select(
        F.expr("id AS depot_id"),
        "id",
        zero_cost(edges).alias("cost"),
        F.expr("0L AS hops"),
    )


def _search_depot_batches(
    adjacency: Adjacency, depots: DataFrame, zero: Column, count_hops: bool = False
) -> Iterator[tuple[list[Any], DataFrame]]:
    """Yield each batch of depot ids with its costs, one column per depot, so one message covers the whole batch."""
    for batch in distinct_pages(depots, "id", DEPOTS_PER_RUN):
        seed_columns = [
            F.when(F.col("id") == depot, zero).alias(f"value_{slot}")
            for slot, depot in enumerate(batch)
        ]
        seeds = depots.select("id", *adjacency.layers, *seed_columns)
        yield batch, CostSearch(adjacency, seeds, count_hops).settle().values
