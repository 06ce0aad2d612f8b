"""Build the graphs and edge sets used by jobs from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import Graph
from hopweave.operators.construction import (
    deduplicate_vertices,
    graph_of_edges,
    property_graph,
    valued_graph,
)
from hopweave.sources import text
from hopweave.sources.replay import export_lines
from hopweave.sources.tables import read_table

DEFAULT_SOURCE = 1

# Value assigned to vertices that appear only in the edge list.
DEFAULT_VERTEX_VALUE = 1

FRIEND = "friend"
FOLLOW = "follow"
VALID_AGE_CONDITION = "age BETWEEN 1 AND 119"


def load_valued_network(spark: SparkSession, data_dir: str) -> Graph:
    """Load the weighted network with vertex values."""
    vertices = read_table(spark, data_dir, "valued_vertices")
    edges = read_table(spark, data_dir, "weighted_edges")
    return valued_graph(vertices, edges, DEFAULT_VERTEX_VALUE)


def network(spark: SparkSession, data_dir: str) -> Graph:
    """Load the weighted network without vertex values."""
    return graph_of_edges(
        read_table(spark, data_dir, "weighted_edges"),
        read_table(spark, data_dir, "valued_vertices"),
    )


def filter_non_negative_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with non-negative weights, the only ones valid for delivery routes."""
    return edges.filter("weight >= 0")


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the network edges with non-negative weights."""
    return filter_non_negative_edges(read_table(spark, data_dir, "weighted_edges"))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load route requests as deduplicated ``(request_id, src, dst)`` rows."""
    return (
        read_table(spark, data_dir, "route_requests")
        .select("request_id", "src", "dst")
        .distinct()
    )


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one ``(id, title)`` row per article."""
    return deduplicate_vertices(
        text.parse_vertices(read_table(spark, data_dir, "article_lines"))
    )


def link_graph(
    spark: SparkSession,
    data_dir: str,
    articles_path: str | None = None,
    links_path: str | None = None,
) -> Graph:
    """Load the article link graph, reading each input from text files if a path is given, otherwise from its table."""
    article_lines, link_lines = (
        (
            text.read_lines(spark, path)
            if path
            else read_table(spark, data_dir, table_name)
        )
        for table_name, path in (
            ("article_lines", articles_path),
            ("link_lines", links_path),
        )
    )
    return property_graph(
        text.parse_vertices(article_lines), text.parse_edges(link_lines)
    )


def resolve_text_path(
    spark: SparkSession, data_dir: str, table_name: str, path: str | None
) -> str:
    """Return ``path`` if given, otherwise export the table's lines as text and return the export path."""
    return path or export_lines(read_table(spark, data_dir, table_name))


def load_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the graph of people ``(id, name, age)`` and their typed edges."""
    return property_graph(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "social_edges"),
    )


def friendships(social_edges: DataFrame) -> DataFrame:
    """Return friend edges, excluding self-loops."""
    return social_edges.filter(f"relationship = '{FRIEND}' AND src <> dst")


def follows(social_edges: DataFrame) -> DataFrame:
    """Return follow edges with a non-null ``created_at``, excluding self-loops."""
    return social_edges.filter(
        f"relationship = '{FOLLOW}' AND src <> dst AND created_at IS NOT NULL"
    )
