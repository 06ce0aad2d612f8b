"""Connected and strongly connected components.

Both algorithms propagate the minimum pseudo-random priority. Unlike raw ids, priorities do not end up
sorted along a path, so few vertices are updated repeatedly and few passes are needed. The priority is
the ``xxhash64`` of a 64-bit code, which is a permutation, so there are no collisions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.edges import to_bidirectional_edges, undirected_pairs
from hopweave.operators.relaxation import Relaxation
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import materialize, save

# Minimum edge endpoint count for extracting a high-degree pivot's strong component first. Affects only the plan.
MIN_ENDS_FOR_PIVOT = 10_000


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component_id, component_size)``, ignoring direction. ``component_id`` is the smallest member id."""
    encoded = EncodedGraph(graph.bare())
    return encoded.decode(
        _label_components(encoded.ids, _connected_groups(encoded.edges)),
        "id",
        "component_id",
    )


def extend_components(members: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Incrementally update ``members(id, component_id)`` with new ``edges``. Pass None to start from an empty graph.

    Each existing component is contracted into a single vertex, so the search size is bounded by the new edges.
    """
    edges = edges.select("src", "dst").filter("src <> dst")
    if members is None:
        return connected_components(graph_of_edges(edges)).drop("component_size")
    component_edges = lookup_ends(edges, members, "left").selectExpr(
        "coalesce(src_component_id, src) AS src",
        "coalesce(dst_component_id, dst) AS dst",
    )
    merged = connected_components(
        graph_of_edges(materialize(undirected_pairs(component_edges)))
    ).drop("component_size")
    merged = materialize(merged)
    relabelled = lookup(
        members, merged.toDF("component_id", "merged_id"), "component_id", "left"
    )
    new_members = merged.join(members, "id", "left_anti")
    return relabelled.selectExpr(
        "id", "coalesce(merged_id, component_id) AS component_id"
    ).union(new_members)


def strong_components(graph: Graph, flag_closed: bool = True) -> DataFrame:
    """Return the strongly connected components as ``(id, component_id, component_size)``.

    ``component_id`` is the smallest member id. If ``flag_closed`` is set, add a ``closed`` column that is
    true for components with no outgoing edges.
    """
    encoded = EncodedGraph(graph.bare())
    members = materialize(
        _label_components(encoded.ids, _strongly_connected_groups(encoded.edges))
    )
    if flag_closed:
        open_components = (
            lookup_ends(encoded.edges, members.select("id", "component_id"))
            .filter("src_component_id <> dst_component_id")
            .selectExpr("src_component_id AS component_id", "false AS closed")
            .distinct()
        )
        members = lookup(members, open_components, "component_id", "left").fillna(
            {"closed": True}
        )
    return encoded.decode(members, "id", "component_id")


def group_nearby_vertices(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``(id, group)`` for the endpoints of ``edges``, along with a convergence flag.

    The group is the minimum priority within a few hops in either direction, so only connected vertices
    share a group. The flag indicates whether the groups are already complete components.
    """
    with Adjacency(to_bidirectional_edges(edges.select("src", "dst"))) as adjacency:
        relaxation = Relaxation(
            adjacency, adjacency.sources.selectExpr("id", "xxhash64(id) AS value")
        ).advance()
    return relaxation.values.selectExpr("id", "value AS group"), relaxation.settled


def _connected_groups(edges: DataFrame) -> DataFrame:
    """Contract nearby vertices level by level. Even a long path shrinks by a constant factor per level."""
    levels, saved_edges = [], None
    while True:
        groups, converged = group_nearby_vertices(edges)
        levels.append(groups)
        if converged:
            break
        contracted_edges = lookup_ends(edges, groups).selectExpr(
            "src_group AS src", "dst_group AS dst"
        )
        previous_edges = saved_edges
        saved_edges = save(undirected_pairs(contracted_edges))
        if previous_edges:
            previous_edges.discard()
        if not saved_edges.rows:
            break
        edges = saved_edges.frame
    if saved_edges:
        saved_edges.discard()

    merged, fallback_expr = levels.pop(), "group"
    for groups in reversed(levels):
        # Hash groups that converged early as many times as the others to avoid label collisions.
        fallback_expr = f"xxhash64({fallback_expr})"
        joined = lookup(groups, merged.toDF("group", "merged"), "group", "left")
        merged = joined.selectExpr("id", f"coalesce(merged, {fallback_expr}) AS group")
    return merged


def _strongly_connected_groups(edges: DataFrame) -> DataFrame:
    """Return ``(id, group)`` for all vertices on a cycle and for some singleton components.

    Each pass finds the minimum priority upstream and downstream of every vertex. If the two are equal,
    the vertex is in the same component as the vertex with that priority. An edge whose endpoints differ
    in either value cannot be on a cycle, so it is pruned, splitting the remaining graph for the next pass.

    Large graphs tend to have most edges in one giant component, where priorities would be overwritten
    many times. The first pass therefore propagates only from a high-degree pivot, once over each edge.
    """
    resolved_groups, saved_edges = [], None
    edges = edges.filter("src <> dst")
    while True:
        with Adjacency(
            to_bidirectional_edges(edges), ["forward"], degree=F.count("*")
        ) as adjacency:
            # Only a vertex with both incoming and outgoing edges can be on a cycle.
            degree_stats = adjacency.sources.groupBy("id").agg(
                F.expr("count(1) AS sides"), F.expr("min(degree) AS degree")
            )
            candidates = degree_stats.filter("sides = 2")
            pivot_only = (
                not resolved_groups and adjacency.lanes.edge_count >= MIN_ENDS_FOR_PIVOT
            )
            if pivot_only:
                candidates = materialize(
                    candidates.orderBy(F.desc("degree"), "id").limit(1)
                )
            seeds = candidates.selectExpr(
                "id", "xxhash64(id) AS value", "explode(array(true, false)) AS forward"
            )
            relaxation = Relaxation(adjacency, seeds).settle()
        min_priorities = materialize(
            relaxation.values.groupBy("id").agg(
                F.expr("min(value) FILTER (WHERE forward) AS upstream"),
                F.expr("min(value) FILTER (WHERE NOT forward) AS downstream"),
            )
        )
        resolved_groups.append(
            min_priorities.filter("upstream = downstream").selectExpr(
                "id", "upstream AS group"
            )
        )
        if pivot_only:
            remaining_edges = edges
            for endpoint in ("src", "dst"):
                remaining_edges = lookup(
                    remaining_edges,
                    resolved_groups[0].selectExpr(f"id AS {endpoint}"),
                    endpoint,
                    "left_anti",
                )
        else:
            unresolved_edges = lookup_ends(
                edges, min_priorities.filter("upstream <> downstream")
            )
            remaining_edges = unresolved_edges.filter(
                "src_upstream = dst_upstream AND src_downstream = dst_downstream"
            )
        previous_edges = saved_edges
        saved_edges = save(remaining_edges.select("src", "dst"))
        relaxation.discard()
        if previous_edges:
            previous_edges.discard()
        if not saved_edges.rows:
            return reduce(DataFrame.union, resolved_groups)
        edges = saved_edges.frame


def _label_components(ids: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each vertex its component id and size. Ungrouped vertices become singleton components."""
    group_stats = groups.groupBy("group").agg(
        F.expr("min(id) AS smallest"), F.expr("count(1) AS size")
    )
    return ids.join(lookup(groups, group_stats, "group"), "id", "left").selectExpr(
        "id",
        "coalesce(smallest, id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )
