"""PageRank run to convergence, with a guaranteed error bound on each rank.

A vertex's residual is what one more iteration would add to its rank. A vertex is active if its absolute
residual exceeds a threshold. Active vertices add the residual to their rank and push it to their
neighbours' residuals; inactive vertices send no messages.

The exact ranks result from propagating ``reset`` from every vertex indefinitely, and the error results from
propagating the residuals in the same way. So if no residual exceeds some fraction of ``reset``, that fraction
bounds the relative error of every rank, regardless of graph size.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import NotConvergedError
from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.pagerank import (
    RESET,
    Walk,
    build_rank_adjacency,
    with_out_weight,
)
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.blocks import SuperstepRules
from hopweave.plans.supersteps import STEPS_PER_CHECKPOINT, Supersteps

MAX_ITERATIONS = 1000

# Scaling the ranks changes every residual, so only do it while more than this fraction of vertices is already active.
SCALING_FRACTION = 0.1

# Messages are rounded to this many significant bits to compress well. The remainder stays in the sender's residual.
MESSAGE_BITS = 5

# Large graphs iterate on blocks while more than this fraction of vertices is active. Affects only the execution plan.
ACTIVE_FRACTION = 0.05


def converged_pagerank(
    graph: Graph,
    tolerance: float = 0.001,
    reset: float = RESET,
    start: DataFrame | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the vertices with a ``pagerank`` whose relative error is at most ``tolerance``.

    The result also has ``raw_rank``, the rank before normalization. Pass a previous result as ``start``
    to warm-start the run, which converges faster if the graph has changed little.
    """
    encoded = EncodedGraph(graph.with_edges(graph.edges.select("src", "dst")))
    if start is None:
        vertices = encoded.ids.selectExpr("id", "1D AS rank")
    else:
        previous_ranks = encoded.encode(start.select("id", "raw_rank"), "id")
        vertices = encoded.ids.join(previous_ranks, "id", "left").selectExpr(
            "id", "coalesce(raw_rank, 1D) AS rank"
        )

    initial_aggs = [
        F.expr(f"{carry_state(name)} AS {name}") for name in ("out_weight", "rank")
    ]
    initial_aggs.append(
        F.expr(f"{Walk(reset).next_rank('rank')} - {carry_state('rank')} AS residual")
    )
    # Normalization divides by the mean rank, which can have the same relative error, so allow for both.
    threshold = float(reset * tolerance / (2 + tolerance))
    metric_aggs = {
        "mean": F.avg("rank"),
        "mean_residual": F.avg("residual"),
        "total_residual": F.expr("sum(abs(residual))"),
        "unsettled": F.count_if(F.abs("residual") > threshold),
    }

    with build_rank_adjacency(encoded.edges) as adjacency:

        def step(ranks: DataFrame) -> DataFrame:
            vertex_count = metrics["rows"]
            # Blocks are sized by edge count, so only use them if vertices do not outnumber edges.
            use_blocks = (
                metrics["unsettled"] > ACTIVE_FRACTION * vertex_count
                and vertex_count <= adjacency.lanes.edge_count
            )
            return _run_push_iterations(adjacency, ranks, reset, threshold, use_blocks)

        state = adjacency.deliver(
            with_out_weight(adjacency, vertices).fillna({"out_weight": 1.0})
        ).agg(*initial_aggs)
        run = Supersteps(state, step, adjacency.partitions, sorted_by=["id"])
        metrics = run.advance(0, **metric_aggs).measured
        residual_at_last_scaling = math.inf
        while metrics["unsettled"]:
            if run.steps * STEPS_PER_CHECKPOINT >= max_iterations:
                raise NotConvergedError(
                    f"the ranks are not within {tolerance} of their limits after {max_iterations} iterations"
                )
            # Only scale again once the total residual has halved; otherwise fall back to plain iteration.
            residual_halved = metrics["total_residual"] <= residual_at_last_scaling / 2
            if (
                residual_halved
                and metrics["unsettled"] > SCALING_FRACTION * metrics["rows"]
            ):
                residual_at_last_scaling = metrics["total_residual"]
                run.state = _rebalance_ranks(run.state, metrics["mean_residual"], reset)
            metrics = run.advance(1, **metric_aggs).measured
    normalized_rank = (F.col("rank") / F.lit(metrics["mean"])).alias("pagerank")
    return encoded.attach(
        run.state.select("id", normalized_rank, F.expr("rank AS raw_rank"))
    )


def _run_push_iterations(
    adjacency: Adjacency,
    state: DataFrame,
    reset: float,
    threshold: float,
    use_blocks: bool = False,
) -> DataFrame:
    """Return ``state`` after ``STEPS_PER_CHECKPOINT`` residual push iterations.

    The iterations accumulate what each vertex has ``sent`` per unit of outgoing weight, and what it has ``received``.
    """
    residual_expr = f"(residual - sent * out_weight + {1 - reset!r}D * received)"
    if use_blocks and adjacency.blocks is not None:
        initial_state = state.selectExpr(
            "id", "out_weight", "residual", "0D AS sent", "0D AS received"
        )
        updates = adjacency.blocks.run(
            initial_state, _residual_push_rules(reset, threshold), STEPS_PER_CHECKPOINT
        )
    else:
        updates = _push_residuals(adjacency, state, residual_expr, threshold)
    merged = state.join(updates.select("id", "sent", "received"), "id", "left").fillna(
        {"sent": 0.0, "received": 0.0}
    )
    return merged.selectExpr(
        "id",
        "out_weight",
        "rank + sent * out_weight AS rank",
        f"{residual_expr} AS residual",
    )


def _residual_push_rules(reset: float, threshold: float) -> SuperstepRules:
    """Build superstep rules that implement ``_push_residuals`` on NumPy arrays."""
    split_factor = float(2 ** (53 - MESSAGE_BITS) + 1)

    def send(state: np.ndarray) -> np.ndarray:
        out_weight, initial_residual, sent, received = state
        residual = initial_residual - sent * out_weight + (1 - reset) * received
        unrounded = np.where(np.abs(residual) > threshold, residual / out_weight, 0.0)
        messages = unrounded * split_factor - (unrounded * split_factor - unrounded)
        sent += messages
        return messages[None]

    def receive(state: np.ndarray, messages: np.ndarray, step: int) -> None:
        state[3] += messages[0]

    return SuperstepRules((4, 1), np.float64(0), np.add, send, np.multiply, receive)


def _push_residuals(
    adjacency: Adjacency, state: DataFrame, residual_expr: str, threshold: float
) -> DataFrame:
    """Return ``(id, sent, received)`` for vertices that send or receive residuals. Only these are shuffled."""
    unrounded_expr = f"if(abs({residual_expr}) > {threshold!r}D, {residual_expr} / out_weight, 0D) AS due"
    # Veltkamp splitting keeps the most significant bits of a double.
    scaled_expr = f"due * {2 ** (53 - MESSAGE_BITS) + 1}D"
    message = F.expr(f"{scaled_expr} - ({scaled_expr} - due)")
    sum_aggs = [
        F.expr(f"sum(if({IS_STATE_ROW}, sent + share, 0D)) AS sent"),
        F.expr(f"sum(if({IS_STATE_ROW}, received, share * weight)) AS received"),
    ]
    senders = state.filter(F.abs("residual") > threshold).selectExpr(
        "*", "0D AS sent", "0D AS received"
    )
    for _ in range(STEPS_PER_CHECKPOINT):
        messages = senders.selectExpr(
            "id", "sent", "received", unrounded_expr
        ).withColumn("share", message)
        updates = adjacency.deliver(messages, sends="share <> 0").agg(*sum_aggs)
        senders = updates.join(state, "id")
    return updates


def _rebalance_ranks(state: DataFrame, mean_residual: float, reset: float) -> DataFrame:
    """Scale all ranks so that the residuals sum to zero, since error common to all ranks decays the slowest."""
    if mean_residual >= reset:
        return state
    factor = reset / (reset - mean_residual)
    return state.withColumns(
        {
            "rank": factor * F.col("rank"),
            "residual": reset + factor * (F.col("residual") - reset),
        }
    )
