"""Jobs that analyse the topology of the weighted network."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import inputs
from hopweave.jobs.output import JobOutput
from hopweave.operators import bridges, components, degrees, edges, sharding, spanning
from hopweave.sources.tables import read_table


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in- and out-degree distributions, to check for skew before running iterative jobs."""
    return degrees.degree_distribution(inputs.network(spark, data_dir))


def collapse_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parallel edges into one per (src, dst) pair, aggregating weights and flagging bidirectional pairs."""
    return edges.collapse_parallel_edges(read_table(spark, data_dir, "weighted_edges"))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the network, ignoring edge direction."""
    return components.connected_components(inputs.network(spark, data_dir))


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimum spanning tree for each connected component of the network."""
    return spanning.minimum_spanning_forest(
        read_table(spark, data_dir, "weighted_edges")
    )


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges (edges whose removal disconnects a component) and count the vertices on each side."""
    return bridges.bridges(read_table(spark, data_dir, "weighted_edges"))


def partition_graph(
    spark: SparkSession,
    data_dir: str,
    shards: int = 8,
    imbalance: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Partition the network into balanced shards with few cross-shard edges, write them, and report the edge cut.

    The ``vertices`` and ``edges`` tables are partitioned by shard. Each edge is stored in its source vertex's shard.
    """
    graph = inputs.network(spark, data_dir)
    assignments = sharding.assign_shards(graph, shards, imbalance)
    output = JobOutput(spark, "partition_graph", output_dir)
    # A partitioned write of an empty DataFrame would produce no file for readers to infer the schema from.
    vertex_part_cols, edge_part_cols = (
        [] if df.isEmpty() else ["shard"] for df in (assignments, graph.edges)
    )
    vertices = output.table("vertices").write(assignments, partitionBy=vertex_part_cols)
    edges_df = output.table("edges").write(
        sharding.shard_edges(graph.edges, assignments), partitionBy=edge_part_cols
    )

    shard_sizes = dict(vertices.groupBy("shard").count().collect())
    cut_count, edge_count = edges_df.selectExpr(
        "count_if(shard <> dst_shard)", "count(1)"
    ).first()
    output.note(
        f"Shard sizes: {', '.join(str(shard_sizes.get(shard, 0)) for shard in range(shards))}"
    )
    output.note(
        f"Edges cut: {cut_count} of {edge_count} ({cut_count / max(edge_count, 1):.1%})"
    )
    return sharding.count_cut_edges(vertices, edges_df)
