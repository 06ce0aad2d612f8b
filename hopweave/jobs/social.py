"""Jobs on the social graph of people and their typed relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.jobs import inputs
from hopweave.jobs.output import JobOutput
from hopweave.operators import (
    cohesion,
    communities,
    construction,
    messaging,
    patterns,
    suggestions,
)
from hopweave.sources.tables import read_table


def property_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and preview the property graph, and return the union of its vertex and edge rows."""
    graph = inputs.load_social_graph(spark, data_dir)
    graph = graph.with_edges(graph.edges.select("src", "dst", "relationship"))
    JobOutput(spark, "property_graph", output_dir).note(graph.describe())
    graph.show()
    vertices = graph.vertices.selectExpr("'vertex' AS kind", "*")
    edges = construction.flag_resolved(graph).selectExpr("'edge' AS kind", "*")
    return vertices.unionByName(edges, allowMissingColumns=True)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex table of the property graph, with one row per person."""
    return inputs.load_social_graph(spark, data_dir).vertices


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the edge table of the property graph, marking the edges whose ends are both people."""
    return construction.flag_resolved(inputs.load_social_graph(spark, data_dir))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge with the attributes of its source and destination vertices."""
    return messaging.triplets(inputs.load_social_graph(spark, data_dir)).selectExpr(
        "edge.src",
        "src.name AS src_name",
        "src.age AS src_age",
        "edge.relationship",
        "edge.dst",
        "dst.name AS dst_name",
        "dst.age AS dst_age",
    )


def match_pattern(
    spark: SparkSession,
    data_dir: str,
    required: str = "a friend b, a follow c, b follow c",
    absent: str = "c follow a, c follow b",
    condition: str = "a.age > b.age",
    columns: str = "a.id, b.id, c.id, c.name",
) -> DataFrame:
    """Find all matches of a graph pattern defined by required edges, absent edges and an attribute predicate.

    Each edge has three tokens: source variable, relationship (``*`` for any) and destination variable.
    The column ``a.id`` is aliased to ``a_id``.
    The default pattern matches a person and a younger friend who both follow a third person who follows neither back.
    """
    pattern = patterns.Pattern(
        _parse_pattern_edges(required),
        _parse_pattern_edges(absent),
        condition or "true",
    )
    matches = patterns.match_pattern(inputs.load_social_graph(spark, data_dir), pattern)
    return matches.select(
        *(F.col(name).alias(name.replace(".", "_")) for name in _items(columns))
    )


def friend_subgraph(
    spark: SparkSession,
    data_dir: str,
    min_age: int = 30,
    max_age: int = 60,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract the friendship subgraph for an age range, and write its vertex and edge tables."""
    subgraph = inputs.load_social_graph(spark, data_dir).subgraph(
        vertices=F.col("age").between(min_age, max_age),
        edges=F.col("relationship") == inputs.FRIEND,
    )
    output = JobOutput(spark, "friend_subgraph", output_dir)
    output.table("vertices").write(subgraph.vertices)
    return (
        output.table("edges").write(subgraph.edges).select("src", "dst", "created_at")
    )


def age_band_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the edges between ten-year age bands, per relationship. Unknown ages map to band -1."""
    band = F.expr(f"if({inputs.VALID_AGE_CONDITION}, age - age % 10, -1)")
    return construction.summary_graph(
        inputs.load_social_graph(spark, data_dir), "band", band, "relationship"
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient, over all edge types."""
    return cohesion.triangle_counts(read_table(spark, data_dir, "social_edges"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number in the friendship graph."""
    return cohesion.core_numbers(_load_friendships(spark, data_dir)).withColumnRenamed(
        "degree", "friend_count"
    )


def label_communities(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Detect communities in the friendship graph using label propagation."""
    return communities.label_communities(_load_friendships(spark, data_dir), steps)


def modularity_communities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect communities in the friendship graph using multilevel modularity optimisation."""
    members, modularity = communities.modularity_communities(
        _load_friendships(spark, data_dir)
    )
    JobOutput(spark, "modularity_communities", output_dir).note(
        f"Modularity: {modularity:.6f}"
    )
    return members


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` friend suggestions for each person, ranked by mutual friend count."""
    candidates = suggestions.suggest_neighbours(_load_friendships(spark, data_dir), k)
    return candidates.withColumnRenamed("mutual", "mutual_friends")


def _load_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.friendships(read_table(spark, data_dir, "social_edges"))


def _items(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _parse_pattern_edges(edge_spec: str) -> list[patterns.PatternEdge]:
    edges = [item.split() for item in _items(edge_spec)]
    if any(len(tokens) != 3 for tokens in edges):
        raise ValueError(
            f"each edge must be three words, as in 'a follow b', but got {edge_spec!r}"
        )
    return [
        patterns.PatternEdge(src, None if edge_type == "*" else edge_type, dst)
        for src, edge_type, dst in edges
    ]
