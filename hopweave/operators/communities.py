"""Community detection using label propagation and the Louvain method.

Both ignore edge direction, duplicate edges and self-loops, and exclude isolated vertices.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.operators.coding import simple_graph
from hopweave.operators.edges import (
    to_bidirectional_edges,
    explode_endpoints,
    canonicalize_edges,
)
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency, carry_state
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.scratch import materialize, save
from hopweave.plans.supersteps import Supersteps

# Percentage of vertices allowed to move per iteration. At 100, neighbours would swap communities indefinitely.
MOVING_PERCENT = 70


def label_communities(edges: DataFrame, steps: int = 5) -> DataFrame:
    """Run synchronous label propagation and return ``(id, community, community_size)``.

    Each vertex starts with its own id as its label. In each step it adopts the most frequent label among
    itself and its neighbours, breaking ties by the smallest label.
    """
    encoded = simple_graph(edges)
    most_frequent_label = F.expr(
        "min(struct(-count, community)).community AS community"
    )
    with Adjacency(to_bidirectional_edges(encoded.edges)) as adjacency:

        def propagate_labels(state: DataFrame) -> DataFrame:
            return (
                adjacency.deliver(state, ["community"])
                .count()
                .groupBy("id")
                .agg(most_frequent_label)
            )

        initial_labels = encoded.ids.selectExpr("id", "id AS community")
        members = (
            Supersteps(initial_labels, propagate_labels, adjacency.partitions)
            .advance(steps)
            .state
        )
    sizes = members.groupBy("community").agg(F.expr("count(1) AS community_size"))
    return encoded.decode(lookup(members, sizes, "community"), "id", "community")


def modularity_communities(
    edges: DataFrame, min_gain: float = 0.005
) -> tuple[DataFrame, float]:
    """Run the Louvain method and return ``(id, community, community_size)`` along with the resulting modularity.

    At each level, vertices move to the neighbouring community with the highest modularity gain, and each
    community is then contracted into one vertex of the next level. Both loops stop when the gain is below
    ``min_gain``. Each community is identified by its smallest vertex id.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be above 0, not {min_gain}")
    encoded = simple_graph(edges)
    weighted_edges = encoded.edges.selectExpr("src", "dst", "1D AS weight")
    degrees = (
        explode_endpoints(weighted_edges)
        .groupBy("id")
        .agg(F.expr("double(count(1)) AS volume"), F.expr("0D AS inside"))
    )
    first_level = save(degrees, total=F.sum("volume"))
    nodes = first_level.frame
    total_volume = first_level.metrics["total"]
    members = encoded.ids.selectExpr("id", "id AS node")
    modularity = 0.0

    while total_volume:
        assignments, previous_modularity, modularity = _optimise_level(
            nodes, weighted_edges, total_volume, min_gain
        )
        members = lookup(
            members, assignments.toDF("node", "community"), "node"
        ).selectExpr("id", "community AS node")
        if modularity - previous_modularity < min_gain:
            break
        nodes, weighted_edges = _merge_nodes(nodes, weighted_edges, assignments)

    members = materialize(members)
    community_stats = members.groupBy("node").agg(
        F.expr("min(id) AS community"), F.expr("count(1) AS community_size")
    )
    return (
        encoded.decode(
            lookup(members, community_stats, "node").drop("node"), "id", "community"
        ),
        modularity,
    )


def _optimise_level(
    nodes: DataFrame, edges: DataFrame, total_volume: float, min_gain: float
) -> tuple[DataFrame, float, float]:
    """Run one Louvain level and return the best ``(id, community)`` found, with the modularity before and after.

    ``nodes`` holds each node's degree sum (``volume``) and the portion contributed by internal edges (``inside``).
    """
    state = best_state = save(
        nodes.selectExpr("id", "volume", "inside", "id AS community")
    )
    scores = []
    directed_edges = lookup(
        to_bidirectional_edges(edges),
        nodes.selectExpr("id AS dst", "volume AS dst_volume"),
        "dst",
    )
    with Adjacency(
        directed_edges, weight=F.sum("weight"), dst_volume=F.max("dst_volume")
    ) as adjacency:
        for iteration in itertools.count():
            next_state = save(
                _local_move_step(adjacency, state.frame, total_volume, iteration),
                score=F.sum("score"),
                gain=F.sum("gain"),
            )
            if scores:
                best_state, obsolete_state = (
                    (state, best_state)
                    if next_state.metrics["score"] > max(scores)
                    else (best_state, state)
                )
                obsolete_state.discard()
            scores.append(next_state.metrics["score"])
            state = next_state
            # A plateau requires two consecutive low-improvement iterations, since one can occur by chance.
            if next_state.metrics["gain"] < min_gain or (
                iteration >= 3 and max(scores[-2:]) - max(scores[:-2]) < 2 * min_gain
            ):
                break
    state.discard()
    return best_state.frame.select("id", "community"), scores[0], max(scores)


def _local_move_step(
    adjacency: Adjacency, state: DataFrame, total_volume: float, iteration: int
) -> DataFrame:
    """Return the next state, with each node's contribution to the modularity of ``state`` (``score``) and best ``gain``."""
    state = state.drop("score", "gain")
    volumes = state.groupBy("community").agg(F.expr("sum(volume) AS community_volume"))
    candidates = adjacency.deliver(
        lookup(state, volumes, "community").hint("merge"), ["community"]
    ).agg(
        F.expr(f"sum(if({IS_STATE_ROW}, 0D, weight)) AS bond"),
        F.expr(f"max({IS_STATE_ROW}) AS is_home"),
        F.expr(f"max(if({IS_STATE_ROW}, volume, dst_volume)) AS volume"),
        F.expr(
            f"min(community_volume - if({IS_STATE_ROW}, volume, 0D)) AS others_volume"
        ),
        F.expr(f"{carry_state('inside')} AS inside"),
    )
    move_score = (
        f"(bond - volume * others_volume / {total_volume!r}D) / {total_volume!r}D"
    )
    best_moves = candidates.groupBy("id", "volume").agg(
        F.expr(
            f"max(struct({move_score} AS worth, is_home, xxhash64(community), community)) AS best"
        ),
        F.expr(f"max({move_score}) FILTER (WHERE is_home) AS home_worth"),
        F.expr("max(community) FILTER (WHERE is_home) AS home"),
        F.expr("max(inside) AS inside"),
    )
    return best_moves.selectExpr(
        "id",
        "volume",
        "inside",
        f"if(pmod(xxhash64({iteration}, id), 100) < {MOVING_PERCENT}, best.community, home) AS community",
        f"home_worth + inside / {total_volume!r}D - pow(volume / {total_volume!r}D, 2) AS score",
        "2 * (best.worth - home_worth) AS gain",
    )


def _merge_nodes(
    nodes: DataFrame, edges: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single node and return the next level's nodes and weighted edges."""
    community_edges = canonicalize_edges(
        lookup_ends(edges, assignments), "src_community", "dst_community", "weight"
    )
    merged_edges = materialize(
        community_edges.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))
    )
    contributions = nodes.join(assignments, "id").selectExpr(
        "community AS id", "volume", "inside"
    )
    contributions = contributions.union(
        merged_edges.filter("src = dst").selectExpr("src", "0D", "2 * weight")
    )
    merged_nodes = contributions.groupBy("id").agg(
        F.expr("sum(volume) AS volume"), F.expr("sum(inside) AS inside")
    )
    return materialize(merged_nodes), merged_edges.filter("src <> dst")
