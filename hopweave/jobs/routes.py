"""Single-source routing jobs on the weighted network."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.sentences import PATH_SEPARATOR, format_path, format_route_line
from hopweave.graph import Graph
from hopweave.jobs import inputs
from hopweave.jobs.inputs import DEFAULT_SOURCE
from hopweave.jobs.output import JobOutput
from hopweave.operators import construction, paths, route_variants, shortest
from hopweave.plans.ordering import number_rows
from hopweave.plans.scratch import materialize, save
from hopweave.sources.store import VersionedTable
from hopweave.sources.tables import read_table


def label_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each vertex's display label, falling back to its id as a string."""
    vertices = inputs.network(spark, data_dir).vertices
    return construction.label_vertices(
        vertices, read_table(spark, data_dir, "vertex_labels")
    )


def order_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertices with their values in id order, numbered from 1."""
    vertices = inputs.load_valued_network(spark, data_dir).vertices.select(
        "id", "value"
    )
    return number_rows(vertices, ["id"]).select("position", "id", "value").orderBy("id")


def seed_costs(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Initialize a shortest-path search with cost 0 at the source and null at every other vertex."""
    return shortest.seed_costs(inputs.network(spark, data_dir), source)


def relax_edges(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Treat vertex values as cost estimates, and list every edge whose relaxation lowers its destination's cost."""
    edges = read_table(spark, data_dir, "weighted_edges")
    non_source_vertices = read_table(spark, data_dir, "valued_vertices").filter(
        F.col("id") != source
    )
    estimates = non_source_vertices.groupBy("id").agg(
        F.expr("bigint(min(value)) AS cost")
    )
    return shortest.relax_edges(
        edges, estimates.union(route_variants.build_search_seed(edges, source))
    )


def shortest_costs(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the shortest-path cost from the source to every vertex, and write a labelled report in id order."""
    output = JobOutput(spark, "shortest_costs", output_dir)
    graph, source_label = _load_labelled_network(spark, data_dir, source, output)
    costs = number_rows(shortest.shortest_costs(graph, source), ["id"]).select(
        "id", "position", "label", "cost"
    )
    output.write_lines(
        "report",
        costs.withColumn("line", format_route_line(source_label, "label", "cost")),
        "id",
    )
    return costs


def shortest_path_tree(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Build a routing table: each vertex's cost, hop count and predecessor on its shortest path from the source."""
    return shortest.shortest_path_tree(inputs.network(spark, data_dir), source)


def trace_routes(
    spark: SparkSession,
    data_dir: str,
    routing_table: str | None = None,
    source: int = DEFAULT_SOURCE,
) -> DataFrame:
    """Reconstruct the path to every reachable vertex from a stored routing table, or one computed for the source.

    ``routing_table`` is the ``result`` directory of a ``shortest_path_tree`` run.
    """
    tree = (
        VersionedTable(spark, routing_table).read()
        if routing_table
        else shortest_path_tree(spark, data_dir, source)
    )
    routes = paths.trace_paths(tree.filter("cost IS NOT NULL"))
    return routes.withColumn(
        "path", F.array_join(F.col("path").cast("array<string>"), ">")
    )


def shortest_paths(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the shortest path from the source to every vertex, and report its vertex labels and cost."""
    output = JobOutput(spark, "shortest_paths", output_dir)
    return _compute_and_report_routes(spark, data_dir, source, output).select(
        "id", "label", "cost", "path"
    )


def report_lines(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a text report with one line per vertex describing its shortest path."""
    return _compute_and_report_routes(
        spark, data_dir, source, JobOutput(spark, "report_lines", output_dir)
    ).select("id", "line")


def round_trip_costs(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Compute the minimum cost from the source to each vertex and back, revealing one-way reachability."""
    graph = inputs.network(spark, data_dir)
    costs = route_variants.round_trip_costs(
        graph.with_edges(inputs.filter_non_negative_edges(graph.edges)), source
    )
    return costs.selectExpr("*", "out_cost + back_cost AS round_trip")


def hop_limited_costs(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, max_hops: int = 6
) -> DataFrame:
    """List each hop count at which a vertex's minimum cost decreases (the Pareto frontier of cost versus hops)."""
    return route_variants.hop_limited_costs(
        inputs.roads(spark, data_dir), source, max_hops
    )


def bottleneck_routes(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Treat weights as capacities, and find the bottleneck capacity of the widest path to each vertex."""
    return route_variants.bottleneck_capacities(inputs.roads(spark, data_dir), source)


def alternative_costs(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE, k: int = 3
) -> DataFrame:
    """Find the k lowest route costs to each vertex, to compare alternatives with the shortest path."""
    return route_variants.alternative_costs(inputs.roads(spark, data_dir), source, k)


def hub_outage_impact(
    spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE
) -> DataFrame:
    """Show how route costs change if the non-source vertex with the highest in-degree is removed."""
    edges = read_table(spark, data_dir, "weighted_edges")
    hub = route_variants.busiest_destination(edges, other_than=source)
    return route_variants.outage_costs(
        inputs.filter_non_negative_edges(edges), source, hub
    )


def _load_labelled_network(
    spark: SparkSession, data_dir: str, source: int, output: JobOutput
) -> tuple[Graph, Column]:
    """Return the network with a ``label`` per vertex, and the source's label. Logs input data quality issues."""
    graph = inputs.network(spark, data_dir)
    labels = read_table(spark, data_dir, "vertex_labels")
    source_label_expr = F.max(F.when(F.col("id") == source, F.col("label")))
    vertices = save(
        construction.label_vertices(graph.vertices, labels), origin=source_label_expr
    )
    source_label = vertices.metrics["origin"]
    if source_label is None:
        source_label = construction.get_vertex_label(labels, source)
        output.note(
            f"The source {source} is not in the graph, so no vertex is reached",
            logging.WARNING,
        )
    output.note(
        f"Edges skipped for lack of a weight: {graph.edges.filter('weight IS NULL').count()}"
    )
    return graph.with_vertices(vertices.frame), F.lit(source_label)


def _compute_and_report_routes(
    spark: SparkSession, data_dir: str, source: int, output: JobOutput
) -> DataFrame:
    graph, source_label = _load_labelled_network(spark, data_dir, source, output)
    routes = shortest.shortest_paths(
        graph, source, stop="label", separator=PATH_SEPARATOR
    )
    routes = materialize(routes.withColumn("path", format_path("path")))
    routes = routes.withColumn(
        "line", format_route_line(source_label, "label", "cost", "path")
    )
    output.write_lines("report", routes, "id")
    return routes
