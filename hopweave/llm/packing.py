"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006). The three steps compose::

    assemble_sequences(pack_pieces(tokenize_into_pieces(documents, tokenizer_file)))
"""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_binary_array,
    limit_arrow_batch_size,
)
from hopweave.llm.tokens import Encoder
from hopweave.plans.scratch import save

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 50_000
ID_BYTES = 4

# Larger than for other text operations, because the fraction of repeated words grows with the chunk size.
TOKENIZER_CHUNK_BYTES = 2 << 20

_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are split, and the first
    piece holds the remainder. ``start`` is the piece's token offset in its document, and ``ids`` holds little-endian
    unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row is treated as a document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), special_as_text)

    def encode(texts: list[bytes]) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        return _split_into_pieces(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
        )

    pieces = map_texts(
        encode,
        F.make_valid_utf8(F.col("text").cast("string")),
        _PIECES_SCHEMA,
        TOKENIZER_CHUNK_BYTES,
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_size: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Rows are distributed evenly over shards of about ``shard_size`` rows, regardless of their keys, and each shard is
    packed in one task using only the lengths. Other columns are preserved. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        saved = save(
            with_row_ids, fitting=F.count_if(F.col("row.length").between(1, capacity))
        )
    if saved.metrics["fitting"] != saved.rows:
        raise ValueError(
            f"{saved.rows - saved.metrics['fitting']} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(saved.rows / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
        bins, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        sequence_ids = bins * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = saved.frame.select(
        "serial", "row.length", F.pmod(F.xxhash64("serial"), num_shards).alias("shard")
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "serial long, sequence_id long, offset long"
    )
    return saved.frame.join(assignments.hint("shuffle_hash"), "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets, length)``, recording their boundaries."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        "length",
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the items in the given order and return the bin and offset of each.

    Let ``n[gap]`` be the number of open bins with residual capacity ``gap``. Each item is assigned to the bin that
    minimizes the sum of ``n[gap] ** 2``, with ties broken by best fit. A new bin is opened only when no open bin has
    room. The online algorithm also opens bins in reserve for later items, which may never arrive in a finite shard.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_bins, num_bins = defaultdict(list), 0
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in enumerate(lengths):
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            # The old gap's count decreases by one and, unless the bin becomes full, the new gap's increases by one.
            cost_delta = (
                1
                - 2 * gap_counts[residuals + length]
                + (2 * gap_counts[residuals] + 1) * (residuals > 0)
            )
            gap = int(residuals[cost_delta.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = open_bins[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
    return bins, offsets


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.Array:
    """Split the concatenated token ids of all documents into one list of pieces per document."""
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = sizes_to_offsets(piece_counts)
    doc_index = offsets_to_segment_ids(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    packed_ids = to_binary_array(ids, sizes_to_offsets(end - start) * ID_BYTES).cast(
        pa.binary()
    )
    fields = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": packed_ids,
    }
    return to_list_array(piece_offsets, pa.record_batch(fields).to_struct_array())
