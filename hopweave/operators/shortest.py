"""Single-source shortest paths using Bellman-Ford supersteps.

Routes follow edge direction and skip edges whose ``weight`` is null. Negative weights are supported.
Results are null for unreachable vertices, and for all vertices if the source is not in the graph.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hopweave.errors import NegativeCycleError
from hopweave.graph import Graph, require_columns
from hopweave.operators.paths import find_roots, trace_paths
from hopweave.operators.relaxation import Relaxation
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.joins import upsert_columns, lookup
from hopweave.plans.partitioning import MESSAGE_BYTES
from hopweave.plans.supersteps import Supersteps

# Number of supersteps before an unconverged search is first checked for a negative cycle.
FIRST_CYCLE_CHECK = 40

ADD_WEIGHT = "value + weight"


def zero_cost(edges: DataFrame) -> Column:
    """Return a zero cost literal: a 64-bit integer for integer weights, otherwise a double."""
    require_columns(edges, ["weight"], "the edge table")
    return F.expr(
        "0L" if isinstance(edges.schema["weight"].dataType, IntegralType) else "0D"
    )


def require_non_negative_weights(edges: DataFrame) -> DataFrame:
    """Drop edges with null weights. A negative weight fails the job that reads it, to prevent an infinite loop."""
    validated_weight = F.expr(
        "if(weight < 0, raise_error('negative weight: ' || weight), weight)"
    )
    return edges.filter("weight IS NOT NULL").withColumn("weight", validated_weight)


def build_min_weight_adjacency(
    edges: DataFrame,
    layers: Sequence[str] = (),
    allow_negative: bool = False,
    message_bytes: int = MESSAGE_BYTES,
) -> Adjacency:
    """Build an adjacency from the edges with non-null weights, keeping the minimum weight among parallel edges."""
    edges = edges.select("src", "dst", "weight", *layers)
    weighted = (
        edges.filter("weight IS NOT NULL")
        if allow_negative
        else require_non_negative_weights(edges)
    )
    return Adjacency(
        weighted, layers, message_bytes=message_bytes, weight=F.min("weight")
    )


def seed_costs(graph: Graph, source: Any) -> DataFrame:
    """Return the initial ``(id, cost)`` rows of a search: 0 at the source and null (unreached) elsewhere."""
    return graph.vertices.select(
        "id", F.when(F.col("id") == source, zero_cost(graph.edges)).alias("cost")
    )


def source_seed(graph: Graph, source: Any) -> DataFrame:
    """Return the ``(id, value)`` seed row for a search from ``source``, or no rows if it is not a vertex."""
    return graph.vertices.filter(F.col("id") == source).select(
        "id", zero_cost(graph.edges).alias("value")
    )


def relax_edges(edges: DataFrame, costs: DataFrame) -> DataFrame:
    """Return ``(src, dst, old_cost, new_cost)`` for each edge that strictly lowers its destination's cost.

    ``costs(id, cost)`` holds the current estimates. An id with a null cost, or without a row, is unreached.
    """
    reached = costs.filter("cost IS NOT NULL")
    with_src_cost = lookup(
        edges.filter("weight IS NOT NULL"),
        reached.selectExpr("id AS src", "cost AS src_cost"),
        "src",
    )
    with_both_costs = lookup(
        with_src_cost,
        reached.selectExpr("id AS dst", "cost AS old_cost"),
        "dst",
        "left",
    )
    candidates = with_both_costs.selectExpr(
        "src", "dst", "old_cost", "src_cost + weight AS new_cost"
    )
    return candidates.filter("old_cost IS NULL OR new_cost < old_cost")


def shortest_costs(graph: Graph, source: Any) -> DataFrame:
    """Return the vertices with their minimum ``cost`` from ``source``.

    Raises ``NegativeCycleError`` if a negative cycle is reachable.
    """
    with build_min_weight_adjacency(
        graph.resolved().edges, allow_negative=True
    ) as adjacency:
        search = _run_search(adjacency, source_seed(graph, source))
    return upsert_columns(
        graph.vertices, search.values.selectExpr("id", "value AS cost")
    )


def shortest_path_tree(graph: Graph, source: Any) -> DataFrame:
    """Return the vertices with ``cost``, ``hops`` and ``pred``, their predecessor on the shortest path from ``source``.

    Ties in cost are broken by the fewest hops, then by the smallest predecessor id.
    """
    return upsert_columns(graph.vertices, _shortest_path_tree(graph, source))


def shortest_paths(
    graph: Graph, source: Any, stop: str = "id", separator: str | None = None
) -> DataFrame:
    """Return the vertices with the ``cost`` and ``path`` of their shortest path from ``source``.

    ``path`` lists the values of the vertex column ``stop``, source first. It is an array, or a delimited
    string if ``separator`` is given.
    """
    tree = _shortest_path_tree(graph, source)
    labels = graph.vertices.select("id", F.col(stop).alias("stop"))
    paths = trace_paths(tree.join(labels, "id"), "stop", separator).select("id", "path")
    return upsert_columns(graph.vertices, tree.select("id", "cost").join(paths, "id"))


def resolve_predecessors(adjacency: Adjacency, search_results: DataFrame) -> DataFrame:
    """Convert the ``value`` and ``hops`` of a cost search into ``cost``, ``hops`` and ``pred``.

    The predecessor is the neighbour that gives the lowest cost. Resolving it in one final pass lets the
    supersteps work on plain numbers.
    """

    def select_predecessors(state: DataFrame) -> DataFrame:
        best_sender = f"min(if({IS_STATE_ROW}, NULL, struct({ADD_WEIGHT} AS cost, hops, sender))).sender"
        messages = adjacency.deliver(state.selectExpr("*", "id AS sender"))
        return messages.agg(
            F.expr(f"{carry_state('value')} AS cost"),
            F.expr(f"{carry_state('hops')} AS hops"),
            F.expr(f"if({carry_state('hops')} > 0, {best_sender}, NULL) AS pred"),
        ).filter("cost IS NOT NULL")

    return (
        Supersteps(search_results, select_predecessors, adjacency.partitions)
        .advance(1)
        .state
    )


def find_negative_cycle_descendants(search: Relaxation) -> DataFrame:
    """Return the vertices, per layer, of an unconverged cost search whose predecessor chain contains a cycle.

    The cost via a predecessor never exceeds the vertex's cost, and if they are equal the predecessor has
    fewer hops, so any such cycle has negative weight. Costs that keep decreasing eventually produce one.
    """
    roots = find_roots(
        resolve_predecessors(search.adjacency, search.values), search.adjacency.layers
    )
    return roots.filter("root_id IS NULL").drop("root_id")


def _shortest_path_tree(graph: Graph, source: Any) -> DataFrame:
    with build_min_weight_adjacency(
        graph.resolved().edges, allow_negative=True
    ) as adjacency:
        return resolve_predecessors(
            adjacency, _run_search(adjacency, source_seed(graph, source)).values
        )


def _run_search(adjacency: Adjacency, seed: DataFrame) -> Relaxation:
    search = Relaxation(adjacency, seed, ADD_WEIGHT, count_hops=True)
    next_check = FIRST_CYCLE_CHECK
    while not search.advance().settled:
        if search.steps >= search.measured["rows"]:
            raise NegativeCycleError(
                "costs still fall on routes with more edges than there are vertices"
            )
        if search.steps >= next_check:
            next_check *= 2
            affected_vertex = find_negative_cycle_descendants(search).first()
            if affected_vertex is not None:
                raise NegativeCycleError(
                    f"a cycle of negative weight lies on the way to vertex {affected_vertex.id}"
                )
    return search
