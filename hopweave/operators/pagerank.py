"""PageRank.

Ranks start at 1. Each iteration sets every rank to ``reset`` plus ``1 - reset`` times the sum of its
incoming contributions, where a vertex divides its rank among its outgoing edges. Parallel edges and
self-loops each count, and the rank of dangling vertices is not redistributed. For output only, ranks
are normalized to a mean of 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.construction import graph_of_edges
from hopweave.operators.edges import explode_endpoints
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import distinct_pages, top_per_group, top_rows
from hopweave.plans.scratch import materialize
from hopweave.plans.supersteps import STEPS_PER_CHECKPOINT, Supersteps

RESET = 0.15

# Scores are compared at this many decimals so that ties do not depend on floating-point summation order.
TIE_DECIMALS = 9

TOPICS_PER_RUN = 16


def ranking_order(score: str, tie_break: str = "id") -> list[Column]:
    """Return the sort keys for a ranking: ``score`` descending, then ``tie_break`` ascending."""
    return [F.expr(f"round({score}, {TIE_DECIMALS})").desc(), F.col(tie_break)]


def build_rank_adjacency(
    edges: DataFrame, weight: str | None = None, layers: Sequence[str] = ()
) -> Adjacency:
    """Build the adjacency for PageRank. With a ``weight`` column, only edges with positive weight are kept."""
    if weight is None:
        return Adjacency(
            edges.select("src", "dst", *layers),
            layers,
            weight=F.expr("double(count(1))"),
        )
    weighted_edges = edges.selectExpr(
        "src", "dst", *layers, f"double(`{weight}`) AS weight"
    ).filter("weight > 0")
    return Adjacency(weighted_edges, layers, weight=F.sum("weight"))


def with_out_weight(links: Adjacency, vertices: DataFrame) -> DataFrame:
    """Add ``out_weight``, the total weight of each vertex's outgoing edges."""
    return vertices.join(
        links.sources.withColumnRenamed("weight", "out_weight"),
        ["id", *links.layers],
        "left",
    )


@dataclass(frozen=True)
class Walk:
    """Random walk parameters. ``restart`` is a SQL expression that gives the initial rank and scales ``reset``."""

    reset: float = RESET
    restart: str = "1D"

    def __post_init__(self) -> None:
        if not 0 < self.reset < 1:
            raise ValueError(
                f"the reset probability must lie strictly between 0 and 1, not {self.reset}"
            )

    def next_rank(self, column: str) -> str:
        """Return the SQL aggregate that computes the next iteration of the ranks in ``column``."""
        return f"""sum(if({IS_STATE_ROW},
            {self.reset!r}D * ({self.restart}),
            {1 - self.reset!r}D * {column} * (weight / out_weight)))"""


class RankIteration(Supersteps):
    """A PageRank run that can be advanced and inspected.

    Each entry in ``walks`` is a state column, so multiple walks share all joins and shuffles. A walk
    is initialized from the column of the same name in ``vertices``, if there is one.
    """

    def __init__(
        self, links: Adjacency, vertices: DataFrame, walks: Mapping[str, Walk]
    ):
        initial = [
            f"double({walk.restart}) AS {name}"
            for name, walk in walks.items()
            if name not in vertices.columns
        ]
        state = with_out_weight(links, vertices.selectExpr("*", *initial))
        passthrough_cols = [
            name for name in state.columns if name not in ("id", *links.layers, *walks)
        ]
        aggregates = [
            F.expr(f"{carry_state(name)} AS {name}") for name in passthrough_cols
        ]
        aggregates += [
            F.expr(f"{walk.next_rank(name)} AS {name}") for name, walk in walks.items()
        ]
        super().__init__(
            state, lambda ranks: links.deliver(ranks).agg(*aggregates), links.partitions
        )
        self._means = {name: F.avg(name) for name in walks}

    def advance(self, num_steps: int = STEPS_PER_CHECKPOINT, **metrics: Column) -> Self:
        return super().advance(num_steps, **self._means, **metrics)

    def rescaled(self, walk: str) -> Column:
        """Return the current ranks of a walk, normalized to a mean of 1."""
        return F.col(walk) / F.lit(self.measured[walk])

    def ranks(self, walk: str) -> DataFrame:
        """Return ``(id, pagerank)`` with the current normalized ranks of a walk."""
        return self.state.select("id", self.rescaled(walk).alias("pagerank"))


def pagerank(
    graph: Graph, iterations: int = 10, reset: float = RESET, weight: str | None = None
) -> DataFrame:
    """Return the vertices with their ``pagerank``, distributing rank in proportion to ``weight`` if given."""
    edges = graph.edges.select("src", "dst", *([] if weight is None else [weight]))
    encoded = EncodedGraph(graph.with_edges(edges))
    return encoded.attach(coded_pagerank(encoded, iterations, reset, weight))


def coded_pagerank(
    graph: EncodedGraph,
    iterations: int,
    reset: float = RESET,
    weight: str | None = None,
) -> DataFrame:
    """Return ``(id, pagerank)`` by encoded id, for jobs that reuse the encoded graph."""
    with build_rank_adjacency(graph.edges, weight) as links:
        return (
            RankIteration(links, graph.ids, {"rank": Walk(reset)})
            .advance(iterations)
            .ranks("rank")
        )


def link_shares(edges: DataFrame) -> DataFrame:
    """Return transition probabilities ``(src, dst, weight)``: the fraction of edges from ``src`` that go to ``dst``."""
    pair_counts = edges.groupBy("src", "dst").agg(F.expr("count(1) AS repeats"))
    out_degrees = edges.groupBy("src").agg(F.expr("count(1) AS leaving"))
    return lookup(pair_counts, out_degrees, "src").selectExpr(
        "src", "dst", "repeats / leaving AS weight"
    )


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``pagerank``, with their ``position``."""
    return top_rows(ranks, ranking_order("pagerank"), k)


def rank_contributors(
    graph: Graph, k: int, limit: int, iterations: int = 10, reset: float = RESET
) -> DataFrame:
    """Return ``(id, position, src, contribution)`` for the ``limit`` largest contributors to each top-``k`` vertex."""
    encoded = EncodedGraph(graph.bare())
    with build_rank_adjacency(encoded.edges) as links:
        run = RankIteration(links, encoded.ids, {"rank": Walk(reset)}).advance(
            iterations
        )
        top_vertices = top_ranked(run.ranks("rank"), k).selectExpr("id AS dst")
        contribution = (
            (1 - reset) * run.rescaled("rank") * F.expr("weight / out_weight")
        )
        contributions = lookup(links.follow(run.state), top_vertices, "dst").select(
            F.expr("dst AS id"), F.expr("id AS src"), contribution.alias("contribution")
        )
        top_sources = materialize(
            top_per_group(
                contributions, ["id"], ranking_order("contribution", "src"), limit
            )
        )
    return encoded.decode(top_sources, "id", "src").select(
        "id", "position", "src", "contribution"
    )


def topic_pagerank(
    graph: Graph, anchors: DataFrame, iterations: int = 10, reset: float = RESET
) -> DataFrame:
    """Return personalized ranks ``(id, topic, pagerank)``, starting and restarting only at ``anchors(id, topic)``."""
    encoded = EncodedGraph(graph.bare())
    anchors = materialize(encoded.encode(anchors.select("id", "topic"), "id"))
    results = [anchors.limit(0).selectExpr("id", "topic", "0D AS pagerank")]
    with build_rank_adjacency(encoded.edges) as links:
        for topics in distinct_pages(anchors, "topic", TOPICS_PER_RUN):
            slots = anchors.select(
                "id",
                F.array_position(F.lit(topics), F.col("topic"))
                .cast("int")
                .alias("slot"),
            )
            masks = slots.groupBy("id").agg(
                F.expr("bit_or(shiftleft(1L, slot)) AS anchored")
            )
            vertices = encoded.ids.join(masks, "id", "left").fillna({"anchored": 0})
            walks = {
                f"rank_{slot}": Walk(reset, f"getbit(anchored, {slot})")
                for slot in range(1, len(topics) + 1)
            }
            run = RankIteration(links, vertices, walks).advance(iterations)
            ranks = F.map_from_arrays(F.lit(topics), F.array(*map(run.rescaled, walks)))
            results.append(
                run.state.select("id", F.explode(ranks).alias("topic", "pagerank"))
            )
    return encoded.decode(reduce(DataFrame.union, results), "id")


def layered_pagerank(
    edges: DataFrame, layer: str, iterations: int = 10, reset: float = RESET
) -> DataFrame:
    """Return ``(layer, id, pagerank)``, treating the edges and endpoints of each ``layer`` as a separate graph."""
    encoded = EncodedGraph(graph_of_edges(edges.select("src", "dst", layer)))
    with build_rank_adjacency(encoded.edges, layers=[layer]) as links:
        vertices = explode_endpoints(encoded.edges, layer).distinct()
        state = (
            RankIteration(links, vertices, {"rank": Walk(reset)})
            .advance(iterations)
            .state
        )
    means = state.groupBy(layer).agg(F.expr("avg(rank) AS mean"))
    return encoded.decode(
        lookup(state, means, layer).selectExpr(layer, "id", "rank / mean AS pagerank"),
        "id",
    )
