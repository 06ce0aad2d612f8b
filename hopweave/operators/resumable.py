"""Checkpointed PageRank that can resume in a later Spark application after a stop or failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.pagerank import RESET, RankIteration, Walk, build_rank_adjacency
from hopweave.sources.store import VersionedTable


def continue_pagerank(
    graph: Graph,
    checkpoints: VersionedTable,
    iterations: int,
    save_every: int = 10,
    reset: float = RESET,
) -> int:
    """Run PageRank up to ``iterations``, resuming from the latest checkpoint if there is one.

    Each version of ``checkpoints`` holds ``(id, raw_rank, iteration)`` and is numbered by its iteration.
    The graph and ``reset`` must match the original run. Returns the number of iterations run by this call.
    """
    if save_every < 1:
        raise ValueError(f"save_every must be at least 1, not {save_every}")
    start = checkpoints.latest_version() or 0
    if start >= iterations:
        return 0
    encoded = EncodedGraph(graph.bare())
    vertices = (
        encoded.encode(checkpoints.read(start).select("id", "raw_rank"), "id")
        if start
        else encoded.ids
    )
    with build_rank_adjacency(encoded.edges) as adjacency:
        run = RankIteration(adjacency, vertices, {"raw_rank": Walk(reset)})
        while (remaining := iterations - start - run.steps) > 0:
            version = start + run.advance(min(remaining, save_every)).steps
            checkpoints.write(
                encoded.attach(
                    run.state.selectExpr("id", "raw_rank", f"{version}L AS iteration")
                ),
                version,
            )
    return run.steps


def read_saved_pagerank(
    checkpoints: VersionedTable, iteration: int | None = None
) -> DataFrame:
    """Read ``(id, pagerank)`` as saved after ``iteration`` (the latest by default), normalized to a mean of 1."""
    ranks = checkpoints.read(iteration)
    return ranks.select(
        "id",
        (F.col("raw_rank") / ranks.agg(F.avg("raw_rank")).scalar()).alias("pagerank"),
    )
