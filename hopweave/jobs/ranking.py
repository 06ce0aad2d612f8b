"""Jobs that rank vertices by link analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.calendar import utc_month
from hopweave.functions.sentences import format_iterations_line
from hopweave.graph import Graph
from hopweave.jobs import inputs
from hopweave.jobs.links import load_link_graph
from hopweave.jobs.output import JobOutput
from hopweave.operators import convergence, hits, resumable, stability
from hopweave.operators import pagerank as ranks
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.construction import property_graph
from hopweave.operators.edges import tag_edges
from hopweave.operators.route_variants import round_trip_costs
from hopweave.plans.joins import lookup_ends
from hopweave.plans.ordering import top_per_group
from hopweave.plans.scratch import materialize
from hopweave.sources import text
from hopweave.sources.store import VersionedTable
from hopweave.sources.tables import read_table

SWEEP_RESET_PERCENTS = (5, 15, 30, 50)


def pagerank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    reset: float = ranks.RESET,
    articles: str | None = None,
    links: str | None = None,
) -> DataFrame:
    """Rank every article using a fixed number of PageRank iterations."""
    return ranks.pagerank(
        inputs.link_graph(spark, data_dir, articles, links), iterations, reset
    )


def top_ranked(
    spark: SparkSession, data_dir: str, k: int = 10, iterations: int = 10
) -> DataFrame:
    """List the top-k people in the social graph in PageRank order, with their attributes."""
    graph = inputs.load_social_graph(spark, data_dir)
    encoded = EncodedGraph(graph.with_edges(graph.bare().edges))
    top_k = encoded.attach(
        ranks.top_ranked(ranks.coded_pagerank(encoded, iterations), k), "inner"
    )
    return top_k.select("position", *graph.vertices.columns, "pagerank").orderBy(
        "position"
    )


def stable_ranking(
    spark: SparkSession,
    data_dir: str,
    articles: str | None = None,
    links: str | None = None,
    k: int = 10,
    reset: float = ranks.RESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the link graph from text, iterate PageRank until the top-k ranking first repeats, and report it."""
    article_lines = text.read_lines(
        spark, inputs.resolve_text_path(spark, data_dir, "article_lines", articles)
    )
    link_lines = text.read_lines(
        spark, inputs.resolve_text_path(spark, data_dir, "link_lines", links)
    )
    output = JobOutput(spark, "stable_ranking", output_dir)
    for name, lines in (("Article", article_lines), ("Link", link_lines)):
        output.note(
            f"{name} lines skipped for lack of a tab: {lines.filter(f'NOT {text.HAS_TAB}').count()}"
        )

    edges = tag_edges(text.parse_edges(link_lines), text.LINK_RELATIONSHIP)
    graph = property_graph(text.parse_vertices(article_lines), edges)
    graph.show()
    ranking = materialize(stability.stable_ranking(graph, k, reset))
    top_article = ranking.first()
    output.note(
        "There are no articles to rank"
        if top_article is None
        else format_iterations_line(top_article.iterations, k)
    )
    return ranking.orderBy("position")


def rank_stored_graph(
    spark: SparkSession,
    data_dir: str,
    graph_dir: str | None = None,
    articles: str | None = None,
    links: str | None = None,
    k: int = 10,
    reset: float = ranks.RESET,
    output_dir: str | None = None,
) -> DataFrame:
    """Run PageRank on a stored link graph until the top-k ranking repeats; write all ranked articles and weighted links.

    ``graph_dir`` is the output directory of a ``load_link_graph`` run; if set, no other input is read. Otherwise the text
    files are first loaded into the ``loaded`` directory. Returns each weighted link with the ranks of its endpoints.
    """
    if graph_dir and (articles or links):
        raise ValueError("give either a stored graph or text files to load, not both")
    output = JobOutput(spark, "rank_stored_graph", output_dir)
    if graph_dir is None:
        graph_dir = f"{output.folder}/loaded"
        load_link_graph(spark, data_dir, articles, links, graph_dir)
    tables = [
        VersionedTable(spark, f"{graph_dir}/{name}").read()
        for name in ("vertices", "edges")
    ]
    graph = Graph(*tables, complete=True)
    encoded = EncodedGraph(graph.with_edges(graph.edges.select("src", "dst")))

    # Compute ranks and link weights on encoded ids, then restore the string ids in the same lookup that adds the ranks.
    ranked, iterations = stability.stable_pagerank(
        Graph(encoded.ids, encoded.edges, complete=True), k, reset
    )
    vertices = materialize(
        encoded.attach(ranked.selectExpr("id", "id AS _link_end", "pagerank"))
    )
    output.table("ranked_vertices").write(vertices.drop("_link_end"))
    endpoints = vertices.selectExpr("_link_end AS id", "id AS name", "pagerank AS rank")
    enriched_edges = lookup_ends(ranks.link_shares(encoded.edges), endpoints)
    edges = materialize(
        enriched_edges.selectExpr(
            "src_name AS src", "dst_name AS dst", "weight", "src_rank", "dst_rank"
        )
    )
    output.table("weighted_links").write(edges.select("src", "dst", "weight"))
    output.note(format_iterations_line(iterations, k))
    return edges.selectExpr("*", f"{iterations}L AS iterations")


def stable_iterations(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    articles: str | None = None,
    links: str | None = None,
) -> DataFrame:
    """Show the top-k ranking at each iteration until it first repeats."""
    history = stability.top_list_history(
        inputs.link_graph(spark, data_dir, articles, links).bare(), k
    )
    return history.select("iteration", "position", "id", "chosen")


def reset_probability_sweep(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compare the stable top-k ranking and its iteration count across reset probabilities."""
    reset_probabilities = [percent / 100 for percent in SWEEP_RESET_PERCENTS]
    history = stability.top_list_history(
        inputs.link_graph(spark, data_dir).bare(), k, reset_probabilities
    )
    return history.filter("chosen").selectExpr(
        "int(round(reset * 100)) AS reset_percent",
        "position",
        "id",
        "pagerank",
        "iteration AS iterations",
    )


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank until every article's rank, not just the top k, converges within the tolerance."""
    return convergence.converged_pagerank(
        inputs.link_graph(spark, data_dir).bare(), tolerance
    ).select("id", "pagerank")


def resume_pagerank(
    spark: SparkSession,
    data_dir: str,
    stop_after: int = 8,
    iterations: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Stop a PageRank run midway, then resume from its checkpoint without recomputing any iteration."""
    if not 0 < stop_after <= iterations:
        raise ValueError(
            f"a run of {iterations} iterations cannot stop after iteration {stop_after}"
        )
    graph = inputs.link_graph(spark, data_dir)
    output = JobOutput(spark, "resume_pagerank", output_dir)
    for target_iteration in (stop_after, iterations):
        iterations_run = resumable.continue_pagerank(
            graph, output.table("progress"), target_iteration
        )
        output.note(
            f"Iterations run to get to iteration {target_iteration}: {iterations_run}"
        )
    checkpoint_table = output.table("progress")
    final_ranks = output.table("ranks").write(
        resumable.read_saved_pagerank(checkpoint_table, iterations)
    )
    return (
        resumable.read_saved_pagerank(checkpoint_table, stop_after)
        .toDF("id", "rank_at_stop")
        .join(final_ranks, "id")
    )


def weighted_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Run PageRank on the weighted network, distributing rank in proportion to edge weight."""
    return ranks.pagerank(inputs.network(spark, data_dir), iterations, weight="weight")


def topic_pagerank(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top-k articles per topic using personalized PageRank seeded with the topic's labelled articles."""
    topic_ranks = ranks.topic_pagerank(
        inputs.link_graph(spark, data_dir),
        read_table(spark, data_dir, "article_topics"),
    )
    top_k = top_per_group(topic_ranks, ["topic"], ranks.ranking_order("pagerank"), k)
    return top_k.select("topic", "position", "id", "pagerank")


def monthly_follow_ranking(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find the top-k accounts by PageRank in each cumulative monthly snapshot of the follow graph."""
    follows = inputs.follows(read_table(spark, data_dir, "social_edges")).withColumn(
        "month", utc_month("created_at")
    )
    months = follows.agg(F.collect_set("month")).scalar()
    links = follows.groupBy("src", "dst").agg(F.expr("min(month) AS since"))
    monthly_links = links.withColumn("month_start", F.explode(months)).filter(
        "month_start >= since"
    )
    monthly_ranks = ranks.layered_pagerank(monthly_links, "month_start")
    top_k = top_per_group(
        monthly_ranks, ["month_start"], ranks.ranking_order("pagerank"), k
    )
    return top_k.select("month_start", "position", "id", "pagerank")


def rank_contributors(
    spark: SparkSession, data_dir: str, k: int = 10, sources: int = 5
) -> DataFrame:
    """List the linking articles that contribute the most PageRank to each of the top-k articles."""
    return ranks.rank_contributors(inputs.link_graph(spark, data_dir), k, sources)


def hubs_and_authorities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute HITS hub and authority scores for each article."""
    return hits.hubs_and_authorities(
        inputs.link_graph(spark, data_dir).bare(), iterations
    )


def hops_from_top_article(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute the hop distance from the highest-ranked article to every other article, and back."""
    encoded = EncodedGraph(inputs.link_graph(spark, data_dir).bare())
    top_article = ranks.top_ranked(ranks.coded_pagerank(encoded, iterations), 1).first()
    unit_weight_graph = Graph(
        encoded.ids, encoded.edges.withColumn("weight", F.lit(1)), complete=True
    )
    hops = round_trip_costs(
        unit_weight_graph, None if top_article is None else top_article.id
    )
    return encoded.attach(
        hops.selectExpr("id", "out_cost AS hops_from", "back_cost AS hops_to")
    )
