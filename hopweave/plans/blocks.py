"""Vectorised NumPy supersteps, for iterations in which most vertices of a large graph send messages.

Storing a message of a few small numbers as its own row is mostly padding. Instead, vertices are hashed to blocks, Spark
cogroups each block's edges with its incoming packets, and everything one block sends to another is a single packet: one
row of compressed columns.

Messages to a vertex are combined before they leave a block, and a block with a hub's edges is split into pieces that
each get a copy of its incoming packets. A group's size is therefore independent of graph size and vertex degree.
"""

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 500_000

BATCHES_PER_PACKING = 50

PACKET_ARROW_SCHEMA = pa.schema(
    {
        "piece": "int32",
        "sent": "bool",
        "width": "int32",
        "size": "int32",
        "data": "binary",
    }
)
PACKET_SPARK_SCHEMA = "piece int, sent boolean, width int, size int, data binary"


class SuperstepRules(NamedTuple):
    """The definition of a superstep, over matrices with one column per vertex or edge.

    ``widths`` is the number of values in a vertex's state and in a message.
    ``nothing`` is the 64-bit identity element of ``combine``. It also initialises the state of a newly reached vertex.
    ``send(state)`` returns each vertex's message, ``carry(messages, weights)`` transforms it along an edge, and
    ``receive(state, inbox, step)`` updates the state in place, where ``step`` starts at 1.
    """

    widths: tuple[int, int]
    nothing: np.generic
    combine: np.ufunc
    send: Callable[[np.ndarray], np.ndarray]
    carry: Callable[[np.ndarray, np.ndarray], np.ndarray]
    receive: Callable[[np.ndarray, np.ndarray, int], None]


class Blocks:
    """Integer edges ``(src, dst, weight)``, cached by source block. ``edge_count`` may be approximate.

    The boolean ``layers`` columns identify separate graphs. Use within ``fixed_partitioning``.
    """

    def __init__(
        self, edges: DataFrame, layers: Sequence[str], edge_count: int, partitions: int
    ):
        self._layers = layers
        self._partitions = partitions
        self._per_layer = partitions * math.ceil(
            edge_count / (partitions * EDGES_PER_BLOCK * 2 ** len(layers))
        )
        block_sizes = dict(edges.groupBy(self._block("src")).count().collect())
        blocks = range(self._per_layer * 2 ** len(layers))
        piece_counts = [
            max(round(block_sizes.get(block, 0) / EDGES_PER_BLOCK), 1)
            for block in blocks
        ]
        self._starts = [0, *itertools.accumulate(piece_counts)]

        piece = _lookup_by_block(self._starts, self._block("src")) + F.pmod(
            F.xxhash64("src", "dst"), _lookup_by_block(piece_counts, self._block("src"))
        )
        columns = (
            piece,
            F.col("src"),
            F.col("dst"),
            self._block("dst"),
            F.col("weight"),
        )
        edge_rows = edges.select(
            *(
                column.cast("bigint").alias(f"c{index}")
                for index, column in enumerate(columns)
            )
        )
        self._edges = (
            _pack_rows(edge_rows, np.int64(0))
            .repartitionById(partitions, "piece")
            .persist()
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._edges.unpersist()

    def run(self, state: DataFrame, rules: SuperstepRules, num_steps: int) -> DataFrame:
        """Run ``num_steps`` supersteps. Besides ``id`` and the layers, ``state`` must hold non-null bigints or doubles."""
        offsets = self._starts
        layers = self._layers
        blocks_per_layer = self._per_layer
        values_df = state.drop("id", *layers)
        value_cols = values_df.columns
        dtype = values_df.dtypes[0][1]

        def finalize_state(key: tuple, incoming: pa.Table) -> pa.Table:
            ids, values = _received(incoming, rules, num_steps)
            layer_bits = offsets.index(key[0].as_py()) // blocks_per_layer
            layer_arrays = [
                np.full(len(ids), bool(layer_bits >> bit & 1))
                for bit in range(len(layers))
            ]
            value_arrays = values.view(np.int64 if dtype == "bigint" else np.float64)
            return pa.table(
                [ids, *layer_arrays, *value_arrays], ["id", *layers, *value_cols]
            )

        state_rows = state.select(self._block("id").cast("bigint"), "id", *value_cols)
        packets = _pack_rows(state_rows, rules.nothing)
        for step in range(num_steps):
            pieces = F.sequence(
                _lookup_by_block(offsets, F.col("piece")),
                _lookup_by_block(offsets, F.col("piece") + 1) - 1,
            )
            cogrouped = self._edges.groupBy("piece").cogroup(
                self._by_piece(packets, F.explode(pieces))
            )
            packets = cogrouped.applyInArrow(
                _make_superstep(rules, step, offsets), PACKET_SPARK_SCHEMA
            )
        schema = [
            "id bigint",
            *(f"`{name}` boolean" for name in layers),
            *(f"`{name}` {dtype}" for name in value_cols),
        ]
        return self._by_piece(
            packets, _lookup_by_block(offsets, F.col("piece"))
        ).applyInArrow(finalize_state, ", ".join(schema))

    def _block(self, vertex_col: str) -> Column:
        layer_bits = sum(
            F.col(name).cast("int") * 2**bit for bit, name in enumerate(self._layers)
        )
        return (
            F.pmod(F.hash(vertex_col), F.lit(self._per_layer))
            + layer_bits * self._per_layer
        )

    def _by_piece(self, packets: DataFrame, piece: Column) -> GroupedData:
        """Route packets addressed to a block to its pieces, and group them by piece."""
        return (
            packets.withColumn("piece", piece)
            .repartitionById(self._partitions, "piece")
            .groupBy("piece")
        )


def _lookup_by_block(values: Sequence[int], block: Column) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")[block]


def _make_superstep(
    rules: SuperstepRules, completed_steps: int, offsets: list[int]
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def run_superstep(key: tuple, edges: pa.Table, incoming: pa.Table) -> pa.Table:
        outgoing, piece = [], key[0].as_py()
        if incoming.num_rows:
            ids, state = _received(incoming, rules, completed_steps)
            messages = rules.send(state)
            if piece in offsets:
                outgoing.append(
                    to_packet(offsets.index(piece), ids, state - rules.nothing)
                )
            is_sender = (messages != rules.nothing).any(axis=0)
            if edges.num_rows and is_sender.any():
                outgoing += _build_message_packets(
                    edges, ids[is_sender], messages[:, is_sender], rules
                )
        return pa.Table.from_pylist(outgoing, PACKET_ARROW_SCHEMA)

    return run_superstep


def _build_message_packets(
    edges: pa.Table, sender_ids: np.ndarray, messages: np.ndarray, rules: SuperstepRules
) -> list[dict]:
    sources, columns = zip(*map(from_packet, edges.to_pylist()), strict=True)
    src, (dst, dst_block, weight) = np.concatenate(sources), np.hstack(columns)
    sender_indices = np.searchsorted(sender_ids, src).clip(max=len(sender_ids) - 1)
    active_edges = np.flatnonzero(sender_ids[sender_indices] == src)
    if not len(active_edges):
        return []
    active_edges = active_edges[np.argsort(dst[active_edges], kind="stable")]
    starts = run_starts(dst[active_edges])
    edge_messages = rules.carry(
        messages.take(sender_indices[active_edges], axis=1),
        weight[active_edges].astype(messages.dtype),
    )
    combined = rules.combine.reduceat(edge_messages, starts, axis=1)
    return pack_by_address(
        dst_block[active_edges[starts]],
        dst[active_edges[starts]],
        combined - rules.nothing,
        sent=True,
    )


def _received(
    incoming: pa.Table, rules: SuperstepRules, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order, and their state after applying the messages of ``step``."""
    packets = [
        (packet["sent"], *from_packet(packet)) for packet in incoming.to_pylist()
    ]
    ids = np.sort(np.concatenate([packet_ids for _, packet_ids, _ in packets]))
    ids = ids[run_starts(ids)]
    state, inbox = (np.full((width, len(ids)), rules.nothing) for width in rules.widths)
    for is_message, packet_ids, columns in packets:
        indices = np.searchsorted(ids, packet_ids)
        values = columns.view(state.dtype) + rules.nothing
        if is_message:
            inbox[:, indices] = rules.combine(inbox[:, indices], values)
        else:
            state[:, indices] = values
    if step:
        rules.receive(state, inbox, step)
    return ids, state


def _pack_rows(rows: DataFrame, identity: np.generic) -> DataFrame:
    """Encode ``rows`` as packets. The columns must be an address, an id and 64-bit values, in that order."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, BATCHES_PER_PACKING)):
            addresses, ids, *columns = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            values = np.vstack(columns).view(identity.dtype) - identity
            yield pa.RecordBatch.from_pylist(
                pack_by_address(addresses, ids, values), PACKET_ARROW_SCHEMA
            )

    return rows.mapInArrow(pack_batches, PACKET_SPARK_SCHEMA)


def pack_by_address(
    addresses: np.ndarray, ids: np.ndarray, values: np.ndarray, sent: bool = False
) -> list[dict]:
    order = np.lexsort((ids, addresses))
    groups = np.split(order, run_starts(addresses[order])[1:])
    return [
        to_packet(addresses[group[0]], ids[group], values.take(group, axis=1), sent)
        for group in groups
        if len(group)
    ]


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def to_packet(
    address: int, ids: np.ndarray, values: np.ndarray, sent: bool = False
) -> dict:
    """Build a compressed packet. Ids are delta-encoded and columns are byte-shuffled to group the zero bytes."""
    matrix = np.vstack([np.diff(ids, prepend=0), values.view(np.int64)])
    width, size = matrix.shape
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(width, size, 8)
        .transpose(0, 2, 1)
    )
    data = pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)
    return {
        "piece": int(address),
        "sent": sent,
        "width": width,
        "size": size,
        "data": data,
    }


def from_packet(packet: dict) -> tuple[np.ndarray, np.ndarray]:
    width, size = packet["width"], packet["size"]
    planes = np.frombuffer(
        pa.decompress(packet["data"], 8 * width * size, "zstd"), np.uint8
    ).reshape(width, 8, size)
    matrix = planes.transpose(0, 2, 1).ravel().view(np.int64).reshape(width, size)
    return np.cumsum(matrix[0]), matrix[1:]
