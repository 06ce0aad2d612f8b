"""Balanced graph partitioning into shards with a small edge cut.

There are three phases. Coarsening merges vertices, level by level, into clusters no larger than a shard. Initial
assignment places the largest clusters whole and fills the remaining capacity with the other vertices, ordered by
cluster. Refinement moves individual vertices to the shard that holds most of their edges. The initial assignment is
balanced and no move exceeds a shard's capacity, so balance is guaranteed. The cut is small but not necessarily minimal.
"""

import heapq
import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.operators.edges import (
    to_bidirectional_edges,
    explode_endpoints,
    canonicalize_edges,
)
from hopweave.plans.adjacency import IS_STATE_ROW, Adjacency
from hopweave.plans.joins import lookup, lookup_ends
from hopweave.plans.ordering import number_rows
from hopweave.plans.partitioning import fixed_partitioning
from hopweave.plans.scratch import (
    Saved,
    checkpoint,
    materialize,
    save,
    compute_and_save,
    small_table,
)

ROUNDS_PER_LEVEL = 3

# Coarsening stops at the first level that reduces the remaining edge cut by less than this fraction.
MIN_LEVEL_GAIN = 0.15

# Percentage of nodes allowed to move per round. At 100, neighbours would swap groups indefinitely.
MOVING_PERCENT = 70

# Moves with similar gain are hashed into this many buckets, so a task processes a group's buckets, never its nodes.
MOVE_BUCKETS = 1024

# Number of largest clusters, per shard, whose sizes are collected to the driver to assign them without splitting.
WHOLE_CLUSTERS_PER_SHARD = 16


def assign_shards(
    graph: Graph, num_shards: int = 8, imbalance: float = 0.1, min_gain: float = 0.01
) -> DataFrame:
    """Return the vertices with a zero-based ``shard`` column.

    No shard exceeds ``1 + imbalance`` times the average shard size, rounded up. Every edge row counts, regardless of
    direction. Refinement stops after a round that reduces the edge cut by less than the fraction ``min_gain``.
    """
    if num_shards < 1 or imbalance < 0 or min_gain <= 0:
        raise ValueError(
            f"cannot make {num_shards} shards with an imbalance of {imbalance} and a least gain of {min_gain}"
        )

    def compute_assignments() -> DataFrame:
        encoded = EncodedGraph(graph.with_edges(graph.bare().edges))
        nodes = save(encoded.ids.selectExpr("id", "1L AS size"))
        edges = _merge_edge_weights(
            encoded.edges.selectExpr("src", "dst", "1L AS weight")
        )
        propagation = _BoundedLabelPropagation(
            nodes.rows,
            math.ceil((1 + Fraction(str(imbalance))) * nodes.rows / num_shards),
        )
        with _lay_out(nodes.frame, edges.frame) as adjacency:
            members, clusters = _coarsen_graph(
                propagation, adjacency, nodes.frame, edges
            )
            initial_state = _assign_initial_shards(
                members, clusters, num_shards, propagation
            )
            refined = _refine_shards(
                propagation, adjacency, initial_state, edges.metrics["weight"], min_gain
            )
        return encoded.attach(refined.selectExpr("id", "int(group) AS shard"))

    return compute_and_save(compute_assignments).frame


def shard_edges(edges: DataFrame, assigned: DataFrame) -> DataFrame:
    """Add the source's ``shard`` and the destination's ``dst_shard`` to each edge. They differ for cut edges."""
    sharded_edges = lookup_ends(
        edges.drop("shard", "src_shard", "dst_shard"), assigned.select("id", "shard")
    )
    return sharded_edges.withColumnRenamed("src_shard", "shard")


def count_cut_edges(assigned: DataFrame, sharded_edges: DataFrame) -> DataFrame:
    """Return ``(id, shard, cut_edges)`` with the number of outgoing cut edges per vertex."""
    cut_counts = (
        sharded_edges.filter("shard <> dst_shard").groupBy(F.expr("src AS id")).count()
    )
    joined = assigned.select("id", "shard").join(cut_counts, "id", "left")
    return joined.selectExpr("id", "shard", "coalesce(count, 0) AS cut_edges")


class _BoundedLabelPropagation:
    """Label propagation on a state ``(id, size, group)`` of ``total`` size, with group sizes capped at ``capacity``."""

    def __init__(self, total: int, capacity: int):
        self.total = total
        self.capacity = capacity
        self._turns = itertools.count()

    def wishes(self, candidates: DataFrame) -> Saved:
        """Propose moves, returning the state with each node's ``target`` group and move bucket (``lot``).

        A group's score is the node's edge weight into it, minus the weight expected by chance for a group of that size.
        The ``inside`` metric is the total intra-group edge weight before the moves.
        """
        score_expr = f"bond - others / {self.total} * volume"
        scored = (
            candidates.filter(f"is_home OR others + size <= {self.capacity}")
            .groupBy("id", "size")
            .agg(
                F.expr(
                    f"max(struct({score_expr} AS worth, is_home, xxhash64(group), group, others)) AS best"
                ),
                F.expr(
                    f"max(struct({score_expr} AS worth, group, bond)) FILTER (WHERE is_home) AS home"
                ),
            )
        )
        hash_expr = f"xxhash64({next(self._turns)}, id)"
        proposals = scored.selectExpr(
            "id",
            "size",
            "home.group",
            "home.bond",
            f"if(best.is_home OR pmod({hash_expr}, 100) >= {MOVING_PERCENT}, NULL, best.group) AS target",
            f"{self.capacity} - best.others AS room",
            f"pmod({hash_expr}, {MOVE_BUCKETS}) - {MOVE_BUCKETS} * floor(log2((best.worth - home.worth) / size)) AS lot",
        )
        return save(proposals, inside=F.expr("coalesce(sum(bond), 0) div 2"))

    @staticmethod
    def grant(proposals: DataFrame) -> Saved:
        """Return the next state. Each group accepts move buckets up to its capacity, highest gain per vertex first."""
        unchanged = proposals.filter("target IS NULL")
        pending = proposals.filter("target IS NOT NULL")
        buckets = pending.groupBy("target", "room", "lot").agg(
            F.expr("sum(size) AS size")
        )
        running_totals = buckets.withColumn(
            "filled", F.sum("size").over(Window.partitionBy("target").orderBy("lot"))
        )
        accepted = running_totals.filter("filled <= room").selectExpr(
            "target", "lot", "target AS granted"
        )
        updated = lookup(pending, accepted, ["target", "lot"], "left").unionByName(
            unchanged, allowMissingColumns=True
        )
        return save(
            updated.selectExpr(
                "id", "size", "coalesce(granted, group) AS group", "group AS former"
            )
        )


def _candidate_groups(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Return one row per node and candidate group: its current group and each adjacent one.

    ``bond`` is the node's edge weight into the group, and ``others`` is the group's size excluding the node.
    """
    loads = state.groupBy("group").agg(F.expr("sum(size) AS load"))
    return adjacency.deliver(
        lookup(state, loads, "group").hint("merge"), ["group"]
    ).agg(
        F.expr(f"sum(if({IS_STATE_ROW}, 0, weight)) AS bond"),
        F.expr(f"max({IS_STATE_ROW}) AS is_home"),
        F.expr(f"max(if({IS_STATE_ROW}, size, dst_size)) AS size"),
        F.expr(f"coalesce(max(if({IS_STATE_ROW}, weight, dst_volume)), 0) AS volume"),
        F.expr(f"min(load - if({IS_STATE_ROW}, size, 0)) AS others"),
    )


class _ShardAffinities:
    """Each vertex's edge weight into each shard, updated incrementally.

    The table keeps its partitioning, and only vertices that change shard send messages.
    """

    def __init__(self, adjacency: Adjacency, state: DataFrame):
        self._adjacency = adjacency
        self._table: Saved | None = None
        self._add(materialize(state.selectExpr("id", "group", "1 AS sign")))

    def move(self, next_state: DataFrame) -> None:
        """Update the affinities after vertices move from their ``former`` shard to their new ``group``."""
        self._add(
            next_state.filter("group <> former").selectExpr(
                "id", "stack(2, group, 1, former, -1) AS (group, sign)"
            )
        )

    def options(self) -> DataFrame:
        """Return the same rows as ``_candidate_groups`` for the current state."""
        affinities = self._table.frame
        loads = affinities.groupBy("group").agg(F.expr("sum(member) AS load"))
        return affinities.join(F.broadcast(loads), "group").selectExpr(
            "id",
            "group",
            "bond",
            "member > 0 AS is_home",
            "1L AS size",
            "sum(bond) OVER (PARTITION BY id) AS volume",
            "load - member AS others",
        )

    def _add(self, changes: DataFrame) -> None:
        previous = self._table
        partitions = self._adjacency.partitions
        with fixed_partitioning(changes.sparkSession, partitions):
            deltas = self._adjacency.deliver(changes, ["group"]).agg(
                F.expr(f"sum(if({IS_STATE_ROW}, 0, sign * weight)) AS bond"),
                F.expr(f"sum(if({IS_STATE_ROW}, sign, 0)) AS member"),
            )
            deltas = deltas.repartition(partitions, "id")
            grouped = (
                previous.frame.unionByName(deltas) if previous else deltas
            ).groupBy("id", "group")
            affinities = grouped.agg(
                F.expr("sum(bond) AS bond"), F.expr("sum(member) AS member")
            )
            self._table = checkpoint(affinities.filter("bond > 0 OR member > 0"))
        if previous:
            previous.discard()


def _merge_edge_weights(edges: DataFrame) -> Saved:
    pairs = canonicalize_edges(edges.filter("src <> dst"), "src", "dst", "weight")
    merged = pairs.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))
    return save(merged, weight=F.expr("coalesce(sum(weight), 0)"))


def _lay_out(nodes: DataFrame, edges: DataFrame) -> Adjacency:
    volumes = (
        explode_endpoints(edges, "weight")
        .groupBy("id")
        .agg(F.expr("sum(weight) AS dst_volume"))
    )
    dst_attributes = nodes.join(volumes, "id").selectExpr(
        "id AS dst", "size AS dst_size", "dst_volume"
    )
    directed = lookup(
        to_bidirectional_edges(edges).drop("forward"), dst_attributes, "dst"
    )
    return Adjacency(
        directed,
        weight=F.sum("weight"),
        dst_size=F.max("dst_size"),
        dst_volume=F.max("dst_volume"),
    )


def _coarsen_graph(
    propagation: _BoundedLabelPropagation,
    base_adjacency: Adjacency,
    nodes: DataFrame,
    edges: Saved,
) -> tuple[DataFrame, DataFrame]:
    """Coarsen the graph, returning ``(id, trail)`` per vertex and ``(id, size)`` per top-level cluster.

    ``trail`` lists the vertex's clusters from the top level down to the vertex itself.
    """
    members = nodes.selectExpr("id", "array(id) AS trail")
    groups = _cluster_nodes(propagation, base_adjacency, nodes)
    while True:
        members = lookup(
            members.selectExpr("*", "trail[0] AS node"),
            groups.selectExpr("id AS node", "group"),
            "node",
        )
        members = members.selectExpr("id", "array_prepend(trail, group) AS trail")
        nodes = materialize(
            groups.groupBy(F.expr("group AS id")).agg(F.expr("sum(size) AS size"))
        )
        group_edges = lookup_ends(edges.frame, groups.select("id", "group")).select(
            "src_group", "dst_group", "weight"
        )
        previous_edges = edges
        edges = _merge_edge_weights(group_edges.toDF("src", "dst", "weight"))
        if (
            not edges.rows
            or edges.metrics["weight"]
            > (1 - MIN_LEVEL_GAIN) * previous_edges.metrics["weight"]
        ):
            return members, nodes
        with _lay_out(nodes, edges.frame) as adjacency:
            groups = _cluster_nodes(propagation, adjacency, nodes)


def _cluster_nodes(
    propagation: _BoundedLabelPropagation, adjacency: Adjacency, nodes: DataFrame
) -> DataFrame:
    state = nodes.selectExpr("id", "size", "id AS group")
    saved_state = None
    for _ in range(ROUNDS_PER_LEVEL):
        proposals = propagation.wishes(_candidate_groups(adjacency, state))
        if saved_state:
            saved_state.discard()
        saved_state = propagation.grant(proposals.frame)
        proposals.discard()
        state = saved_state.frame
    return state


def _assign_initial_shards(
    members: DataFrame,
    clusters: DataFrame,
    num_shards: int,
    propagation: _BoundedLabelPropagation,
) -> DataFrame:
    """Build a balanced initial state.

    Each of the largest clusters goes to the least-loaded shard if it fits. The remaining vertices balance the loads.
    """
    loads = [(0, shard) for shard in range(num_shards)]
    cluster_shards = []
    for cluster in (
        clusters.orderBy(F.desc("size"), "id")
        .limit(WHOLE_CLUSTERS_PER_SHARD * num_shards)
        .collect()
    ):
        load, shard = loads[0]
        if load + cluster.size <= propagation.capacity:
            heapq.heapreplace(loads, (load + cluster.size, shard))
            cluster_shards.append((cluster.id, shard))
    shard_lookup = small_table(
        members.sparkSession, cluster_shards, "cluster bigint, group bigint"
    )
    members = materialize(
        lookup(
            members.withColumn("cluster", F.col("trail")[0]),
            shard_lookup,
            "cluster",
            "left",
        )
    )

    target_size = math.ceil(Fraction(propagation.total, num_shards))
    free_slots = [
        max(target_size - load, 0)
        for load, _ in sorted(loads, key=lambda entry: entry[1])
    ]
    boundaries = F.lit(list(itertools.accumulate(free_slots)))
    unassigned = number_rows(members.filter("group IS NULL"), ["trail"])
    newly_assigned = unassigned.select(
        "id", F.size(F.filter(boundaries, lambda bound: bound < F.col("position")))
    )
    assigned = (
        members.filter("group IS NOT NULL").select("id", "group").union(newly_assigned)
    )
    return assigned.selectExpr("id", "1L AS size", "group")


def _refine_shards(
    propagation: _BoundedLabelPropagation,
    adjacency: Adjacency,
    state: DataFrame,
    weight: int,
    min_gain: float,
) -> DataFrame:
    """Move vertices until a round's relative gain is below ``min_gain``, and return the state with the smallest cut."""
    affinities = _ShardAffinities(adjacency, state)
    best = propagation.wishes(affinities.options())
    while cut_weight := weight - best.metrics["inside"]:
        next_state = propagation.grant(best.frame)
        affinities.move(next_state.frame)
        latest = propagation.wishes(affinities.options())
        gain = latest.metrics["inside"] - best.metrics["inside"]
        best, rejected = (latest, best) if gain > 0 else (best, latest)
        next_state.discard()
        rejected.discard()
        if gain < min_gain * cut_weight:
            break
    return best.frame
