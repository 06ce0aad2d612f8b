"""Jobs for depots and route requests. Routes use only edges with non-negative weights."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import inputs
from hopweave.jobs.output import JobOutput
from hopweave.operators import depots, requests
from hopweave.operators.construction import graph_of_edges, label_vertices
from hopweave.operators.itineraries import build_itineraries
from hopweave.sources.store import VersionedTable
from hopweave.sources.tables import read_table

BUDGET_PERCENTILES = (50, 90, 99)


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every vertex to the depot that reaches it at the lowest cost."""
    edges = read_table(spark, data_dir, "weighted_edges")
    depot_sites = read_table(spark, data_dir, "depots")
    vertices = graph_of_edges(
        edges, read_table(spark, data_dir, "valued_vertices"), depot_sites
    ).vertices
    return vertices.join(
        depots.nearest_depot(inputs.filter_non_negative_edges(edges), depot_sites),
        "id",
        "left",
    )


def depot_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices reachable within each depot's budget, and where the service areas overlap."""
    return depots.service_areas(*_load_roads_and_depots(spark, data_dir))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each depot's route costs to help set its budget."""
    return depots.cost_percentiles(
        depots.depot_costs(*_load_roads_and_depots(spark, data_dir)), BUDGET_PERCENTILES
    )


def depot_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality over shortest paths from the depots."""
    return depots.depot_betweenness(*_load_roads_and_depots(spark, data_dir))


def requests_via_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's minimum route cost through a depot."""
    return requests.price_via_depot(
        *_load_roads_and_depots(spark, data_dir), inputs.load_requests(spark, data_dir)
    )


def requests_short_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's minimum route cost using at most three hops."""
    return requests.price_short_routes(
        inputs.roads(spark, data_dir), inputs.load_requests(spark, data_dir)
    )


def request_edge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every delivery along the shortest path from its depot, and count the traffic on each edge."""
    return requests.edge_loads(
        *_load_roads_and_depots(spark, data_dir), inputs.load_requests(spark, data_dir)
    )


def depot_routing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every depot's routing table: the cost, hop count and predecessor of each reachable vertex."""
    return depots.routing_tables(*_load_roads_and_depots(spark, data_dir))


def route_itineraries(
    spark: SparkSession,
    data_dir: str,
    routing_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconstruct a labelled stop-by-stop itinerary for each delivery request from stored routing tables.

    ``routing_table`` is the ``result`` directory of a ``depot_routing_tables`` or ``shortest_path_tree`` run, or the
    ``routing`` directory of a previous run of this job. Edges are read only if it is omitted, to write ``routing`` first.
    """
    if routing_table is None:
        table = JobOutput(spark, "route_itineraries", output_dir).table("routing")
        table.write(depot_routing_tables(spark, data_dir))
        routing_table = table.path
    stops = build_itineraries(
        VersionedTable(spark, routing_table).read(),
        inputs.load_requests(spark, data_dir),
    )
    labelled_stops = label_vertices(stops, read_table(spark, data_dir, "vertex_labels"))
    return labelled_stops.select("request_id", "position", "id", "label", "cost")


def _load_roads_and_depots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.roads(spark, data_dir), read_table(spark, data_dir, "depots")
