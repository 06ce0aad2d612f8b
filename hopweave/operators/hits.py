"""Hub and authority scores (Kleinberg's HITS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.edges import reverse_edges
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.supersteps import Supersteps

# Scores grow with every iteration, so rescale at this interval to avoid overflow.
ITERATIONS_PER_RESCALE = 3


def hubs_and_authorities(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return the vertices with ``hub`` and ``authority``, each normalized to mean 1, or 0 if there are no edges.

    Hub scores start at 1. Each iteration sums hub scores over incoming edges to get authority scores,
    then sums authority scores over outgoing edges to get the new hub scores.
    """
    if iterations < 1:
        raise ValueError(f"the number of iterations cannot be {iterations}")
    encoded = EncodedGraph(graph.with_edges(graph.edges.select("src", "dst")))
    edge_count = F.expr("count(1)")
    authority_agg = F.expr(f"sum(if({IS_STATE_ROW}, 0D, hub * repeats)) AS authority")
    score_aggs = [
        F.expr(f"sum(if({IS_STATE_ROW}, 0D, authority * repeats)) AS hub"),
        F.expr(f"{carry_state('authority')} AS authority"),
    ]
    mean_aggs = {score: F.avg(score) for score in ("hub", "authority")}

    with (
        Adjacency(encoded.edges, repeats=edge_count) as forward_adjacency,
        Adjacency(
            reverse_edges(encoded.edges), repeats=edge_count
        ) as reverse_adjacency,
    ):

        def step(state: DataFrame) -> DataFrame:
            return reverse_adjacency.deliver(
                forward_adjacency.deliver(state).agg(authority_agg)
            ).agg(*score_aggs)

        run = Supersteps(
            encoded.ids.selectExpr("id", "1D AS hub"),
            step,
            forward_adjacency.partitions,
        )
        while run.steps < iterations:
            run.advance(
                min(ITERATIONS_PER_RESCALE, iterations - run.steps), **mean_aggs
            )
            run.state = run.state.withColumns(
                {
                    score: F.col(score) / (run.measured[score] or 1.0)
                    for score in mean_aggs
                }
            )
    return encoded.attach(run.state)
