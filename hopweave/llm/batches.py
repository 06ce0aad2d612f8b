"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hopweave.plans.partitioning import session_settings

# Intermediate arrays are tens of times larger than the input text, so keep chunks small for CPU cache locality.
CHUNK_BYTES = 1 << 20


def encode_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty strings."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    ).cast("binary")


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield an ``encode_utf8`` column's values in order, in chunks of about ``chunk_bytes``. Texts are never split."""
    chunk, buffered_bytes = [], 0
    for value in texts:
        if buffered_bytes >= chunk_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
        chunk.append(value.as_py())
        buffered_bytes += len(chunk[-1])
    yield chunk


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    text: str | Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 encoded ``text`` in an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        yield from (
            func(chunk)
            for texts in batches
            for chunk in iter_chunks(texts, chunk_bytes)
        )
        release_memory()

    # The UDF is deterministic, but is marked otherwise so the optimiser does not re-evaluate it for a later filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        encode_utf8(text)
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few chunks, as the JVM and the Python worker each hold multiple off-heap copies."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` is a zero-copy view of ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
