"""Batch route queries, with one ``(request_id, src, dst)`` row per request. All weights must be non-negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.depots import depot_costs, propagate_amounts, routing_tables
from hopweave.operators.edges import to_bidirectional_edges, reverse_edges
from hopweave.operators.shortest import zero_cost
from hopweave.plans.joins import lookup, meeting_points
from hopweave.plans.scratch import materialize


def price_via_depot(
    edges: DataFrame, depots: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, depot_id, cost)`` for each request's cheapest route through a depot.

    Ties go to the smallest depot id. ``depot_id`` and ``cost`` are null if no such route exists.
    """
    seeds = depots.selectExpr("id", "explode(array(true, false)) AS forward")
    costs = depot_costs(to_bidirectional_edges(edges), seeds, ["forward"])
    inbound = costs.filter("NOT forward").selectExpr(
        "id AS src", "depot_id", "cost AS inbound"
    )
    outbound = costs.filter("forward").selectExpr(
        "id AS dst", "depot_id", "cost AS outbound"
    )
    pairs = requests.select("src", "dst").distinct()
    candidates = lookup(lookup(pairs, inbound, "src"), outbound, ["dst", "depot_id"])
    best = candidates.groupBy("src", "dst").agg(
        F.expr("min(struct(inbound + outbound AS cost, depot_id)) AS best")
    )
    return lookup(requests, best, ["src", "dst"], "left").select(
        "request_id", "best.depot_id", "best.cost"
    )


def edge_loads(edges: DataFrame, depots: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(src, dst, request_count)`` per edge, routing each request from a depot along its shortest path.

    Requests are counted per destination, and the counts are then propagated up the depot's shortest-path tree.
    """
    join_keys = ["depot_id", "id"]
    trees = materialize(
        routing_tables(edges, depots)
        .filter("pred IS NOT NULL")
        .select(*join_keys, "pred")
    )
    demand = requests.groupBy(F.expr("src AS depot_id"), F.expr("dst AS id")).agg(
        F.expr("count(1) AS amount")
    )
    destination_demand = lookup(
        demand, depots.selectExpr("id AS depot_id"), "depot_id", "left_semi"
    )
    transit_demand = propagate_amounts(
        trees.selectExpr("depot_id", "id AS src", "pred AS dst"), destination_demand
    )
    return (
        trees.join(destination_demand.union(transit_demand), join_keys)
        .groupBy(F.expr("pred AS src"), F.expr("id AS dst"))
        .agg(F.expr("sum(amount) AS request_count"))
    )


def price_short_routes(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, cost, hops)`` for each request's cheapest route of at most three edges.

    Ties go to the fewest hops. ``cost`` and ``hops`` are null if no such route exists.

    The search is bidirectional: partial routes from the sources are joined to partial routes to the
    destinations. Each middle edge is assigned to the side with the lower fan-out, so a hub's incoming
    edges are never paired with its outgoing edges.
    """
    pairs = materialize(requests.filter("src <> dst").select("src", "dst").distinct())
    min_edges = edges.filter("src <> dst AND weight IS NOT NULL").groupBy("src", "dst")
    min_edges = materialize(
        min_edges.agg((F.min("weight") + zero_cost(edges)).alias("weight"))
    )
    first = materialize(lookup(min_edges, pairs.select("src").distinct(), "src"))
    last = materialize(lookup(min_edges, pairs.select("dst").distinct(), "dst"))

    middle = lookup(
        min_edges,
        first.groupBy(F.expr("dst AS src")).agg(F.expr("count(1) AS before")),
        "src",
    )
    middle = materialize(
        lookup(
            middle,
            last.groupBy(F.expr("src AS dst")).agg(F.expr("count(1) AS after")),
            "dst",
        )
    )
    forward = _partial_routes(pairs, first, middle.filter("before <= after"), last)
    backward = _partial_routes(
        *map(reverse_edges, (pairs, last, middle.filter("before > after"), first))
    )

    routes = meeting_points(
        pairs, forward.toDF("src", "via", "head"), backward.toDF("dst", "via", "tail")
    )
    best = routes.groupBy("src", "dst").agg(
        F.expr(f"min({_CHEAPEST_ROUTE_EXPR}) AS best")
    )
    return lookup(requests, best, ["src", "dst"], "left").selectExpr(
        "request_id",
        "if(src = dst, 0, best.cost) AS cost",
        "if(src = dst, 0L, best.hops) AS hops",
    )


# Selects the cheapest combination of head and tail, each an array of minimum costs indexed by hop count.
_CHEAPEST_ROUTE_EXPR = "least({})".format(
    ", ".join(
        f"nvl2(head[{i}] + tail[{j}], struct(head[{i}] + tail[{j}] AS cost, {i + j}L AS hops), NULL)"
        for i, j in [(1, 0), (1, 1), (2, 1), (1, 2)]
    )
)


def _partial_routes(
    pairs: DataFrame, first: DataFrame, second: DataFrame, last: DataFrame
) -> DataFrame:
    """Return the minimum costs per source and vertex for 0 hops, 1 (``first``) and 2 (``first``, then ``second``).

    A two-hop route is only useful if a ``last`` edge connects it to one of its source's destinations. A 64-bit
    Bloom filter per source tracks the vertices with such an edge and prunes most other routes before the shuffle.
    """
    bit_template = "shiftleft(1L, hash(string({})) & 63)"
    dst_filters = last.groupBy("dst").agg(
        F.expr(f"bit_or({bit_template.format('src')}) AS useful")
    )
    src_filters = (
        lookup(pairs, dst_filters, "dst")
        .groupBy("src")
        .agg(F.expr("bit_or(useful) AS useful"))
    )
    two_hop_routes = lookup(
        lookup(first, src_filters, "src").selectExpr(
            "src", "dst AS stop", "weight", "useful"
        ),
        second.selectExpr("src AS stop", "dst", "weight AS onward"),
        "stop",
    ).filter(f"(useful & {bit_template.format('dst')}) <> 0")
    routes = (
        first.selectExpr("src", "dst", "weight AS cost", "1 AS hops")
        .union(two_hop_routes.selectExpr("src", "dst", "weight + onward", "2"))
        .union(pairs.selectExpr("src", "src", "0", "0"))
    )
    costs_by_hops = ", ".join(
        f"min(cost) FILTER (WHERE hops = {hops})" for hops in range(3)
    )
    return materialize(
        routes.groupBy("src", "dst").agg(F.expr(f"array({costs_by_hops}) AS costs"))
    )
