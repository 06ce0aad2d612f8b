"""Path reconstruction from stored routing tables, without reading the edges.

Only the requested paths are reconstructed, each once. Pointer jumping doubles the number of known stops in every
pass, so the number of passes is logarithmic in the longest path length and no row holds an entire path.
The routing table is first pruned to the vertices that can be on a requested path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import require_columns
from hopweave.operators.depots import propagate_amounts
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import materialize, save

STOP_KEYS = ["src", "id"]

# Pruning costs one superstep per hop, so all vertices at or beyond this depth are kept. Affects only the execution plan.
PRUNING_HOPS = 30


def build_itineraries(routing: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, position, id, cost)`` for each stop of each request ``(request_id, src, dst)``.

    ``routing`` is the output of ``routing_tables``, or of ``shortest_path_tree``, whose source is then the only depot.
    Positions start from 1 at ``src``. A request yields no rows unless its ``src`` is a depot that reaches its ``dst``,
    and a single row if the two are equal.
    """
    destinations = requests.selectExpr("src", "dst AS id").distinct()
    pruned_routing = _prune_routing_table(_key_by_origin(routing), destinations)
    final_stops = save(
        pruned_routing.join(destinations, STOP_KEYS, "left_semi").selectExpr(
            "src", "id AS dst", "id", "hops + 1 AS position"
        ),
        longest=F.expr("coalesce(max(position), 0)"),
    )
    stops, stride = final_stops.frame, 1
    pointers = pruned_routing.filter("pred IS NOT NULL").select(*STOP_KEYS, "pred")
    saved_pointers = None
    while stride < final_stops.metrics["longest"]:
        if stride > 1:
            doubled_pointers = lookup(
                pointers, pointers.toDF("src", "pred", "onward"), ["src", "pred"]
            )
            stale_pointers = saved_pointers
            saved_pointers = save(
                doubled_pointers.selectExpr(*STOP_KEYS, "onward AS pred")
            )
            if stale_pointers:
                stale_pointers.discard()
            pointers = saved_pointers.frame
        earlier_stops = lookup(
            stops.filter(f"position > {stride}"), pointers, STOP_KEYS
        )
        earlier_stops = earlier_stops.selectExpr(
            "src", "dst", "pred AS id", f"position - {stride} AS position"
        )
        stops = stops.union(materialize(earlier_stops))
        stride = 2 * stride
    if saved_pointers:
        saved_pointers.discard()
    stops_with_cost = lookup(
        stops, pruned_routing.select(*STOP_KEYS, "cost"), STOP_KEYS
    )
    routes = lookup(
        requests.select("request_id", "src", "dst"), stops_with_cost, ["src", "dst"]
    )
    return routes.select("request_id", "position", "id", "cost")


def _prune_routing_table(routing: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return a subset of ``routing`` that includes every stop on the paths to ``destinations``."""
    seeds = destinations.union(
        routing.filter(f"hops = {PRUNING_HOPS}").select(*STOP_KEYS)
    )
    tree_edges = routing.filter(f"pred IS NOT NULL AND hops <= {PRUNING_HOPS}")
    ancestors = propagate_amounts(
        tree_edges.selectExpr("src AS depot_id", "id AS src", "pred AS dst"),
        seeds.selectExpr("src AS depot_id", "id", "1L AS amount"),
    )
    is_prunable = F.expr(f"coalesce(hops < {PRUNING_HOPS}, false)")
    on_route = routing.filter(is_prunable).join(
        seeds.union(ancestors.select("depot_id", "id")), STOP_KEYS, "left_semi"
    )
    return materialize(on_route.unionByName(routing.filter(~is_prunable)))


def _key_by_origin(routing: DataFrame) -> DataFrame:
    """Return the routing rows of reachable vertices, with the path's source vertex as ``src``."""
    columns = ["id", "cost", "hops", "pred"]
    require_columns(routing, columns, "the routing table")
    reachable = routing.filter("cost IS NOT NULL")
    if "depot_id" in routing.columns:
        return reachable.selectExpr("depot_id AS src", *columns)
    source = reachable.filter("pred IS NULL").agg(F.min("id")).first()[0]
    return reachable.select(
        F.lit(source).cast(routing.schema["id"].dataType).alias("src"), *columns
    )
