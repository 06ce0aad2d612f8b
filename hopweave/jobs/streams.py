"""Jobs that run a streaming query over a replay of an input table.

A job restarted with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import inputs
from hopweave.jobs.output import JobOutput
from hopweave.operators.depots import depot_costs
from hopweave.plans.adjacency import Adjacency
from hopweave.sources.replay import replay, stream_folder
from hopweave.sources.tables import read_table
from hopweave.streaming.links import LinkIngest
from hopweave.streaming.network import EdgeState, RouteQuotes, SpreadMaximum
from hopweave.streaming.social import DailyFollows, FollowBacks, LiveComponents


def stream_link_ingest(
    spark: SparkSession,
    data_dir: str,
    links: str | None = None,
    files_per_batch: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest edge files as they land in a folder, validate them against the articles, and update link counts."""
    folder = JobOutput(spark, "stream_link_ingest", output_dir).folder
    if links is None:
        lines = _replay_table(spark, data_dir, "link_lines", folder, "text")
    else:
        lines = stream_folder(spark, links, "line string", "text", files_per_batch)
    return LinkIngest(inputs.load_articles(spark, data_dir), folder).catch_up(lines)


def stream_edge_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed edge from a stream of out-of-order upserts and deletes."""
    folder = JobOutput(spark, "stream_edge_state", output_dir).folder
    return EdgeState(spark, folder).catch_up(
        _replay_table(spark, data_dir, "edge_changes", folder)
    )


def stream_propagate_max(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each vertex's propagated maximum from a stream of new values."""
    folder = JobOutput(spark, "stream_propagate_max", output_dir).folder
    graph = inputs.load_valued_network(spark, data_dir)
    messages = _replay_table(spark, data_dir, "vertex_messages", folder)
    with Adjacency(graph.bare().edges) as adjacency:
        return SpreadMaximum(graph.vertices, adjacency, folder).catch_up(messages)


def stream_route_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute quotes for a stream of delivery requests from depot route costs, and maintain daily totals per depot."""
    folder = JobOutput(spark, "stream_route_quotes", output_dir).folder
    costs = depot_costs(
        inputs.roads(spark, data_dir), read_table(spark, data_dir, "depots")
    )
    return RouteQuotes(costs, folder).catch_up(
        _replay_table(spark, data_dir, "route_requests", folder)
    )


def stream_daily_follows(
    spark: SparkSession, data_dir: str, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Report the top ``k`` accounts per day by distinct followers gained, from a stream of new edges."""
    folder = JobOutput(spark, "stream_daily_follows", output_dir).folder
    return DailyFollows(spark, folder, k).catch_up(
        inputs.follows(_replay_table(spark, data_dir, "social_edges", folder))
    )


def stream_follow_backs(
    spark: SparkSession, data_dir: str, hours: int = 168, output_dir: str | None = None
) -> DataFrame:
    """Detect follows in an edge stream that are reciprocated within ``hours`` (one week by default)."""
    folder = JobOutput(spark, "stream_follow_backs", output_dir).folder
    follows = inputs.follows(_replay_table(spark, data_dir, "social_edges", folder))
    return FollowBacks(spark, folder, hours).catch_up(follows)


def stream_friend_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the connected components of the friendship graph, merging them as new edges arrive."""
    folder = JobOutput(spark, "stream_friend_components", output_dir).folder
    friendships = inputs.friendships(
        _replay_table(spark, data_dir, "social_edges", folder)
    )
    return LiveComponents(spark, folder).catch_up(friendships)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    file_format: str = "parquet",
) -> DataFrame:
    return replay(read_table(spark, data_dir, table), f"{folder}/replay", file_format)
