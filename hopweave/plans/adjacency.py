"""An edge table that is partitioned and cached once for the joins of an iterative job.

A superstep is one join and one aggregation::

    adjacency.deliver(state).agg(...)

The cached edges are not reshuffled, and the aggregation combines messages map-side before the shuffle,
so a vertex with a very high in-degree receives one row per task.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hopweave.plans.blocks import Blocks
from hopweave.plans.partitioning import (
    MESSAGE_BYTES,
    SaltedPartitioner,
    fixed_partitioning,
)
from hopweave.plans.scratch import joins_saved

# True for the row that carries a vertex's own state rather than a neighbour's.
IS_STATE_ROW = "(dst IS NULL)"

# Below this edge count, Python worker startup costs more than blocks save in shuffle size.
MIN_EDGES_FOR_BLOCKS = 20_000


def carry_state(column: str) -> str:
    """Return the SQL aggregate that preserves a vertex's own ``column`` across a superstep."""
    return f"max(if({IS_STATE_ROW}, {column}, NULL))"


class Adjacency:
    """The outgoing edges of every vertex, cached and partitioned by source. Use as a context manager.

    Parallel edges with equal ``kept`` columns are merged into one, whose other attributes are computed
    by ``aggregates``. The edges of a hub are salted across several partitions. The ``layers`` columns
    identify separate graphs within one table; the state must have them too. ``edges`` must have no
    null endpoints.
    """

    def __init__(
        self,
        edges: DataFrame,
        layers: Sequence[str] = (),
        kept: Sequence[str] = (),
        message_bytes: int = MESSAGE_BYTES,
        **aggregates: Column,
    ):
        self._held = ExitStack()
        edges = self._held.enter_context(joins_saved(edges))
        self.layers = list(layers)
        self.lanes = SaltedPartitioner(edges, "src", message_bytes)
        self.partitions = self.lanes.partitions
        # Join keys, mapping each state column to its edge table column.
        self._keys = {"id": "src"} | {layer: f"_edge_{layer}" for layer in layers}
        self._lane_keys = self._keys | (
            {"_lane": "_edge_lane"} if self.lanes.hubs else {}
        )
        self._match = " AND ".join(
            f"{state_key} = {edge_key}"
            for state_key, edge_key in self._lane_keys.items()
        )
        with fixed_partitioning(edges.sparkSession, self.partitions):
            self._table = self._lay_out(edges, kept, aggregates).persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.unpersist()
        self._held.close()

    @property
    def sources(self) -> DataFrame:
        """One row per ``id`` with outgoing edges, with the ``aggregates`` computed over all of them."""
        renames = {edge_key: state_key for state_key, edge_key in self._keys.items()}
        return (
            self._table.filter(IS_STATE_ROW)
            .drop("dst", "_edge_lane")
            .withColumnsRenamed(renames)
        )

    @property
    def edges(self) -> DataFrame:
        """The edges, with parallel edges merged."""
        renames = {self._keys[layer]: layer for layer in self.layers}
        return (
            self._table.filter(f"NOT {IS_STATE_ROW}")
            .drop("_edge_lane")
            .withColumnsRenamed(renames)
        )

    @cached_property
    def blocks(self) -> Blocks | None:
        """The edges, with an integer ``weight``, as ``Blocks``. None for too few edges or unsupported column types."""
        dtypes = [
            dtype for _, dtype in self.edges.select("src", "dst", *self.layers).dtypes
        ]
        if self.lanes.edge_count < MIN_EDGES_FOR_BLOCKS or dtypes != ["bigint"] * 2 + [
            "boolean"
        ] * len(self.layers):
            return None
        with fixed_partitioning(self._table.sparkSession, self.partitions):
            blocks = Blocks(
                self.edges, self.layers, self.lanes.edge_count, self.partitions
            )
        self._held.callback(blocks.release)
        return blocks

    def follow(self, senders: DataFrame) -> DataFrame:
        """Join each sender to its outgoing edges, adding each edge's ``dst`` and attributes."""
        joined = self._on_lanes(senders).join(
            self._table.filter(f"NOT {IS_STATE_ROW}"), F.expr(self._match)
        )
        return joined.drop("_lane", *self._lane_keys.values())

    def deliver(
        self,
        state: DataFrame,
        group_by: Sequence[str | Column] = (),
        sends: str = "true",
    ) -> GroupedData:
        """Send each state row to its own vertex and, where ``sends`` is true, along its outgoing edges.

        The result is grouped by the receiving ``id``, the layers and ``group_by``. Aggregates can read the
        sender's columns and the edge's attributes, and test ``IS_STATE_ROW``.
        """
        condition = F.expr(f"{self._match} AND ({IS_STATE_ROW} OR {sends})")
        joined = self._on_lanes(state).join(self._table, condition, "left")
        if self.lanes.hubs:
            joined = joined.filter(f"_lane = 0 OR NOT {IS_STATE_ROW}")
        return joined.groupBy(
            F.expr("coalesce(dst, id) AS id"), *self.layers, *group_by
        )

    def _lay_out(
        self, edges: DataFrame, kept: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Merge parallel edges and add a state row, with a null ``dst``, for each source."""
        keys = list(self._keys.values())
        salted_keys = list(self._lane_keys.values())
        edges = edges.withColumnsRenamed(
            {layer: self._keys[layer] for layer in self.layers}
        )

        def merge_edges(df: DataFrame, group_by: list[str]) -> DataFrame:
            df = df.withColumn("dst", F.expr("explode(array(dst, NULL))"))
            if kept:
                df = df.withColumns(
                    {
                        name: F.expr(f"if({IS_STATE_ROW}, NULL, `{name}`)")
                        for name in kept
                    }
                )
            if aggregates:
                return df.groupBy(*group_by, "dst", *kept).agg(
                    *(expr.alias(name) for name, expr in aggregates.items())
                )
            return df.select(*group_by, "dst", *kept).distinct()

        # Only hubs are too large for one task, so all other sources are partitioned and merged in a single shuffle.
        if not self.lanes.hubs:
            return merge_edges(
                edges.repartition(self.partitions, *keys), keys
            ).sortWithinPartitions(*keys)
        from_hub = F.col("src").isin(list(self.lanes.hubs)).eqNullSafe(True)
        salt = self.lanes.pick("src", "dst")
        non_hub_edges = (
            edges.filter(~from_hub)
            .withColumn("_edge_lane", salt)
            .repartition(self.partitions, *salted_keys)
        )
        hub_edges = merge_edges(edges.filter(from_hub), keys).withColumn(
            "_edge_lane", F.when(F.expr(IS_STATE_ROW), 0).otherwise(salt)
        )
        # The two inputs are co-partitioned, so Spark unions them partition by partition.
        table = hub_edges.repartition(self.partitions, *salted_keys).unionByName(
            merge_edges(non_hub_edges, salted_keys)
        )
        return table.sortWithinPartitions(*salted_keys)

    def _on_lanes(self, state: DataFrame) -> DataFrame:
        return (
            state.withColumn("_lane", self.lanes.each("id"))
            if self.lanes.hubs
            else state
        )
