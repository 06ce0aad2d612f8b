"""Choose the number of PageRank iterations: the first n whose ordered top-k list equals that of n + 1.

A single run is advanced one iteration at a time, and only the top-k lists are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hopweave.errors import NotConvergedError
from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.pagerank import (
    RESET,
    RankIteration,
    Walk,
    build_rank_adjacency,
    top_ranked,
)
from hopweave.plans.scratch import small_table

MAX_ITERATIONS = 1000


@dataclass
class _TopListHistory:
    """The top-k list of each iteration so far, for one reset probability."""

    reset: float
    lists: list[list[Row]] = field(default_factory=list)

    @property
    def finished(self) -> bool:
        return len(self.lists) > 1 and [row.id for row in self.lists[-1]] == [
            row.id for row in self.lists[-2]
        ]


def top_list_history(
    graph: Graph,
    k: int = 10,
    resets: Sequence[float] = (RESET,),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the top ``k`` of every iteration until two consecutive lists match, for each reset probability.

    The result has ``reset``, ``iteration``, ``position``, the vertex columns, ``pagerank`` and ``chosen``,
    which flags the earlier of the two matching lists. Raises ``NotConvergedError`` at ``max_iterations``.
    """
    encoded = EncodedGraph(graph.with_edges(graph.edges.select("src", "dst")))
    histories = {
        f"rank_{index}": _TopListHistory(reset) for index, reset in enumerate(resets)
    }
    with build_rank_adjacency(encoded.edges) as adjacency:
        run = RankIteration(
            adjacency,
            encoded.ids,
            {name: Walk(history.reset) for name, history in histories.items()},
        )
        while unconverged := [
            name for name, history in histories.items() if not history.finished
        ]:
            _check_iteration_limit(run, k, max_iterations)
            run.advance(1)
            top_dfs = [
                top_ranked(run.ranks(name), k).withColumn("walk", F.lit(name))
                for name in unconverged
            ]
            top_rows = sorted(
                reduce(DataFrame.union, top_dfs).collect(), key=lambda row: row.position
            )
            for name in unconverged:
                histories[name].lists.append(
                    [row for row in top_rows if row.walk == name]
                )

    history_df = small_table(
        graph.vertices.sparkSession,
        [
            (
                history.reset,
                iteration,
                row.position,
                row.id,
                row.pagerank,
                iteration == len(history.lists) - 1,
            )
            for history in histories.values()
            for iteration, rows in enumerate(history.lists, start=1)
            for row in rows
        ],
        "reset double, iteration bigint, position bigint, id bigint, pagerank double, chosen boolean",
    )
    return encoded.attach(history_df, "inner").select(
        "reset", "iteration", "position", *graph.vertices.columns, "pagerank", "chosen"
    )


def stable_ranking(
    graph: Graph,
    k: int = 10,
    reset: float = RESET,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the first stable top ``k``: ``position``, the vertex columns, ``pagerank`` and ``iterations``."""
    chosen = top_list_history(graph, k, [reset], max_iterations).filter("chosen")
    return chosen.select(
        "position",
        *graph.vertices.columns,
        "pagerank",
        F.expr("iteration AS iterations"),
    )


def stable_pagerank(
    graph: Graph,
    k: int = 10,
    reset: float = RESET,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[DataFrame, int]:
    """Return all vertices with ``pagerank`` at the first iteration whose top ``k`` matches the next, and its number."""
    encoded = EncodedGraph(graph.with_edges(graph.edges.select("src", "dst")))
    history = _TopListHistory(reset)
    with build_rank_adjacency(encoded.edges) as adjacency:
        # Convergence is detected one iteration late, so the state also keeps the previous iteration's ranks.
        run = RankIteration(
            adjacency,
            encoded.ids.withColumn("earlier", F.lit(1.0)),
            {"rank": Walk(reset)},
        )
        while not history.finished:
            _check_iteration_limit(run, k, max_iterations)
            run.state = run.state.withColumn("earlier", F.col("rank"))
            run.advance(1, earlier=F.avg("earlier"))
            history.lists.append(
                sorted(
                    top_ranked(run.ranks("rank"), k).collect(),
                    key=lambda row: row.position,
                )
            )
    return encoded.attach(run.ranks("earlier")), run.steps - 1


def _check_iteration_limit(run: RankIteration, k: int, max_iterations: int) -> None:
    if run.steps >= max_iterations:
        raise NotConvergedError(
            f"the top {k} still changes after {max_iterations} iterations"
        )
