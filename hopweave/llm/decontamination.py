"""Detect and remove benchmark text in training documents, using a broadcast hash set of word n-grams."""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import (
    iter_chunks,
    distinct,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    encode_utf8,
)
from hopweave.llm.columns import with_struct_fields
from hopweave.llm.shared import PortableBroadcast
from hopweave.llm.words import NOT_ALPHANUMERIC, Words, extend_hash, split_words
from hopweave.plans.scratch import save

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per hash set. The set uses about twenty times that much memory.
BYTES_PER_PASS = 8 << 20

_SPAN_FIELDS = ("first_word", "words", "first_byte", "bytes")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>>"
_FINDINGS_SCHEMA = (
    f"struct<n_words long, n_hit long, spans {_SPANS_SCHEMA}, item_ids array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` to every row of ``documents(text)``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased. Each item of
    ``benchmark(item_id, text)`` is split into n-grams of ``window`` words; a shorter item is a single n-gram.
    ``n_hit`` counts the document's words covered by a matching n-gram, ``spans`` holds the maximal runs of those
    words, and ``item_ids`` lists the ids of the matched items as sorted strings.

    The documents are not shuffled. A benchmark larger than ``bytes_per_pass`` is partitioned, with one scan of the
    documents per partition. Null text has no words in either input. An item with a null id matches but is not listed,
    and duplicate ids are listed once. Duplicate documents are kept. The new columns replace any of the same name.
    """
    result = documents.withColumns(
        {
            "spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    checkpoint = None
    for pass_idx, items in enumerate(
        _iter_benchmark_partitions(benchmark, bytes_per_pass)
    ):
        if pass_idx:
            prev_checkpoint = checkpoint
            checkpoint = save(result)
            result = checkpoint.frame
            if prev_checkpoint:
                prev_checkpoint.discard()
        result = with_struct_fields(
            result,
            _scan(PortableBroadcast(documents.sparkSession, WindowSet(items, window))),
        )
    return result


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated documents, or remove the matched spans from their ``text``, keeping the same columns.

    Rows without a match, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    other_cols = [name for name in documents.columns if name != "text"]
    temp_names = {name: f"column_{index}" for index, name in enumerate(other_cols)}
    renamed = documents.toDF(
        *(temp_names.get(name, name) for name in documents.columns)
    )
    scanned = find_contamination(renamed, benchmark, window)
    cleaned = (
        scanned.filter("n_hit = 0")
        if remove == "documents"
        else scanned.withColumn("text", _remove_spans())
    )
    return cleaned.select(renamed.columns).toDF(*documents.columns)


class WindowSet:
    """The distinct word n-grams of a set of benchmark items, in a chained hash table backed by flat arrays."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        words = split_words(items["text"].to_pylist(), NOT_ALPHANUMERIC)
        self._codes = {word: code for code, word in enumerate(words.vocabulary)}

        word_counts = np.diff(words.offsets)
        ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_idx = offsets_to_segment_ids(sizes_to_offsets(ngram_counts))
        indices = concat_ranges(words.offsets[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        # One row of word codes per n-gram, padded with -1.
        rows = np.where(
            indices < words.offsets[item_idx + 1, None],
            np.append(words.codes, [-1] * window)[indices],
            -1,
        )
        self._rows, ngram_ids = np.unique(
            rows.astype(np.int32), axis=0, return_inverse=True
        )
        self._items, self._item_offsets = _group_by_key(
            item_idx, ngram_ids, len(self._rows)
        )
        self._lengths = (self._rows >= 0).sum(axis=1)
        self._lengths_in_use = set(self._lengths.tolist())

        word_hashes = words.vocabulary_hashes()
        self._hashes = np.zeros(len(self._rows), np.uint64)
        for codes in self._rows.T:
            self._hashes = np.where(
                codes >= 0, extend_hash(self._hashes, word_hashes[codes]), self._hashes
            )
        n_slots = 8 << len(self._rows).bit_length()
        self._mask = np.uint64(n_slots - 1)
        self._chains, self._chain_offsets = _group_by_key(
            np.arange(len(self._rows)), self._slots(self._hashes), n_slots
        )
        self._occupied = np.diff(self._chain_offsets) > 0

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and n-gram id of every match, comparing words to rule out hash collisions."""
        word_hashes = words.vocabulary_hashes()[words.codes]
        hashes = np.zeros(len(word_hashes), np.uint64)
        candidates = [np.empty((2, 0), np.int64)]
        for length in range(1, self._rows.shape[1] + 1):
            next_word_hashes = word_hashes[length - 1 :]
            hashes = extend_hash(hashes[: len(next_word_hashes)], next_word_hashes)
            if length in self._lengths_in_use:
                candidates.append(self._probe(hashes))
        starts, ngram_ids = np.concatenate(candidates, axis=1)
        length = self._lengths[ngram_ids]
        is_match = (
            starts + length
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        )
        if len(starts):
            benchmark_codes = np.array(
                [self._codes.get(word, -2) for word in words.vocabulary]
            )
            for offset, codes in enumerate(self._rows.T):
                actual_codes = benchmark_codes[
                    words.codes.take(starts + offset, mode="clip")
                ]
                is_match &= (codes[ngram_ids] < 0) | (codes[ngram_ids] == actual_codes)
        return starts[is_match], length[is_match], ngram_ids[is_match]

    def items_of(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the ids of the benchmark items that contain any of the given n-grams."""
        ngram_ids = distinct(ngram_ids)
        starts = self._item_offsets[ngram_ids]
        item_indices = self._items[
            concat_ranges(starts, self._item_offsets[ngram_ids + 1] - starts)
        ]
        return {self.item_ids[item_idx] for item_idx in distinct(item_indices)} - {None}

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & self._mask).view(np.int64)

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index into ``hashes`` and the n-gram id of every hash match."""
        slots = self._slots(hashes)
        indices = np.flatnonzero(self._occupied[slots])
        starts = self._chain_offsets[slots[indices]]
        sizes = self._chain_offsets[slots[indices] + 1] - starts
        indices = np.repeat(indices, sizes)
        ngram_ids = self._chains[concat_ranges(starts, sizes)]
        return np.stack([indices, ngram_ids])[
            :, hashes[indices] == self._hashes[ngram_ids]
        ]


def _group_by_key(
    values: np.ndarray, keys: np.ndarray, key_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` sorted by key, and the start offset of each key's group."""
    offsets = sizes_to_offsets(np.bincount(keys, minlength=key_count))
    return values[np.argsort(keys, kind="stable")].astype(np.int32), offsets.astype(
        np.int32
    )


def _iter_benchmark_partitions(
    benchmark: DataFrame, bytes_per_pass: int
) -> Iterator[pa.Table]:
    """Hash the items into partitions of about ``bytes_per_pass``, and collect them to the driver one at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.length("text") + F.length(F.concat_ws("", "item_id")))
        ).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / bytes_per_pass)
    for partition in range(n_partitions):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_partitions) == partition
        ).toArrow()


def _scan(ngrams: PortableBroadcast) -> Column:
    """Scan ``text`` for benchmark n-grams, merging the matches with ``spans`` and ``item_ids`` from earlier passes."""

    def scan(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in iter_chunks(texts):
            rows = slice(offset, offset := offset + len(chunk))
            results.append(
                _build_findings_array(
                    ngrams.value,
                    split_words(chunk, NOT_ALPHANUMERIC),
                    spans[rows],
                    item_ids[rows],
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(scan, _FINDINGS_SCHEMA).asNondeterministic()(
        encode_utf8("text"), "spans", "item_ids"
    )


def _build_findings_array(
    ngrams: WindowSet, words: Words, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    first, length, ngram_ids = ngrams.occurrences(words)
    doc_idx = np.searchsorted(words.offsets, first, "right") - 1

    ngrams_by_row = defaultdict(list)
    item_ids_by_row = item_ids.to_pylist()
    for row, matched in zip(doc_idx.tolist(), ngram_ids.tolist()):
        ngrams_by_row[row].append(matched)
    for row, matched in ngrams_by_row.items():
        item_ids_by_row[row] = sorted(
            ngrams.items_of(np.array(matched)).union(item_ids_by_row[row])
        )

    prev_spans = spans.flatten()
    prev_doc_idx = spans.value_parent_indices().to_numpy()
    doc_idx = np.concatenate([doc_idx, prev_doc_idx])
    first = np.concatenate(
        [first, prev_spans.field("first_word").to_numpy() + words.offsets[prev_doc_idx]]
    )
    end = first + np.concatenate([length, prev_spans.field("words").to_numpy()])
    doc_idx, first, end = _merge_overlapping_ranges(doc_idx, first, end)

    first_byte = words.bounds[first, 0]
    span_fields = [
        first - words.offsets[doc_idx],
        end - first,
        first_byte - words.text_starts[doc_idx],
        words.bounds[end - 1, 1] - first_byte,
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(words.offsets)))
    columns = {
        "n_words": np.diff(words.offsets),
        "n_hit": np.diff(sizes_to_offsets(end - first)[span_offsets]),
        "spans": to_list_array(
            span_offsets, pa.StructArray.from_arrays(span_fields, _SPAN_FIELDS)
        ),
        "item_ids": pa.array(item_ids_by_row, pa.list_(pa.string())),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_overlapping_ranges(
    doc_idx: np.ndarray, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each document."""
    order = np.argsort(first)
    doc_idx = doc_idx[order]
    first = first[order]
    max_end = np.maximum.accumulate(end[order])
    is_range_start = np.ones(len(first), bool)
    is_range_start[1:] = (first[1:] > max_end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return (
        doc_idx[is_range_start],
        first[is_range_start],
        max_end[np.roll(is_range_start, -1)],
    )


def _remove_spans() -> Column:
    """Return ``text`` with the byte ranges in ``spans`` removed."""
    starts = F.expr(
        "array(0L) || transform(spans, span -> span.first_byte + span.bytes)"
    )
    ends = F.expr("spans.first_byte || array(bigint(octet_length(text)))")
    data = F.col("text").cast("binary")
    fragments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.when(F.size("spans") > 0, F.array_join(fragments, "")).otherwise(
        F.col("text")
    )
