"""Shingle sets, their MinHash samples, and the LSH bands and odd sketches derived from them.

Odd sketches are from Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches"
(2014). Every sample flips one bit of a bitmap. Samples that two sets share cancel in the XOR of their bitmaps, so its
population count measures only their symmetric difference, and is most precise for highly similar sets.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from hopweave.llm.batches import (
    distinct,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    matrix_to_list_array,
)
from hopweave.llm.words import WHITESPACE, extend_hash, split_words

SIGNATURE_SCHEMA = (
    "struct<digest binary, n_shingles long, bands array<long>, sketch array<long>>"
)
SHINGLES_SCHEMA = "struct<digest binary, shingles array<long>>"


@dataclass(frozen=True)
class Sketcher:
    """Sketches texts as sets of ``shingle_words``-word shingles, for a Jaccard similarity threshold of ``percent``.

    With the defaults, a pair exactly at the threshold shares no band with probability 1e-7, and fails the sketch filter
    with probability 1e-6. Both false negative rates drop quickly as similarity increases. For a lower threshold, use
    shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    bands: int = 40
    band_samples: int = 5
    sketch_bits: int = 1024
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit in the samples, and the sketch must fill whole 64-bit words"
            )

    def similarity(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    @property
    def most_differing_bits(self) -> int:
        """The Hamming distance cutoff: the mean for a pair at the threshold plus ``deviations`` standard deviations."""
        threshold = self.percent / 100
        bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - threshold)
        parity_bias = math.exp(-2 * expected_flips / bits)
        sampling_var = 4 * self.samples * threshold * (1 - threshold) * parity_bias**2
        collision_var = (
            bits / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        return math.ceil(
            bits / 2 * (1 - parity_bias)
            + self.deviations * math.sqrt(sampling_var + collision_var)
        )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
        """
        words = split_words(texts, WHITESPACE)
        word_counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        starts = sizes_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.vocabulary_hashes()[
            words.codes
        ]
        hashes = np.zeros(starts[-1], np.uint64)
        for position in range(self.shingle_words):
            hashes = extend_hash(hashes, padded[position : position + len(hashes)])
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        return [
            distinct(hashes[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]

    def shingles(self, texts: list[bytes]) -> pa.Array:
        """Return one ``SHINGLES_SCHEMA`` struct per text."""
        sets = self.shingle_sets(texts)
        values, offsets = _flatten_sets(sets)
        fields = [_hash_sets(sets), to_list_array(offsets, values.view(np.int64))]
        return pa.StructArray.from_arrays(fields, ["digest", "shingles"])

    def signatures(self, texts: list[bytes]) -> pa.Array:
        """Return one ``SIGNATURE_SCHEMA`` struct per text. Equal shingle sets have equal digests."""
        sets = self.shingle_sets(texts)
        values, offsets = _flatten_sets(sets)
        # Salt each MinHash value with its sample number to make it a distinct element with uniformly distributed bits.
        salts = np.arange(1, self.samples + 1, dtype=np.uint64) << np.uint64(32)
        samples = extend_hash(extend_hash(salts, self._minima(values, offsets)), salts)

        bands = np.zeros((len(sets), self.bands), np.uint64)
        for start, end in pairwise(
            range(0, self.bands * self.band_samples + 1, self.bands)
        ):
            bands = extend_hash(bands, samples[:, start:end])

        bit_indices = (samples % np.uint64(self.sketch_bits)).astype(
            np.int64
        ) + self.sketch_bits * np.c_[: len(sets)]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(sets) * self.sketch_bits) & 1
        )
        sketch = (
            np.packbits(parity)
            .view(np.int64)
            .reshape(len(sets), self.sketch_bits // 64)
        )
        fields = [
            _hash_sets(sets),
            np.diff(offsets),
            matrix_to_list_array(bands.view(np.int64)),
            matrix_to_list_array(sketch),
        ]
        return pa.StructArray.from_arrays(
            fields, ["digest", "n_shingles", "bands", "sketch"]
        )

    def _minima(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the ``[set, sample]`` MinHash matrix, using a fixed permutation of the 32-bit integers per sample."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (values >> np.uint64(32)).astype(np.uint32)
        starts = offsets[non_empty]
        minima = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for sample in range(self.samples if len(non_empty) else 0):
            factor, shift = divmod(xxhash.xxh3_64_intdigest(b"", seed=sample), 1 << 32)
            np.multiply(values, np.uint32(factor | 1), out=permuted)
            permuted += np.uint32(shift)
            minima[sample, non_empty] = np.minimum.reduceat(permuted, starts)
        return minima.T


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.empty(0, np.uint64), *sets]), sizes_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
