"""Word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import xxhash

from hopweave.llm.batches import sizes_to_offsets, to_binary_array

# Word separators. All are ASCII, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2 ** 64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: list[bytes]
    codes: np.ndarray  # Vocabulary index of each word.
    offsets: np.ndarray  # The words of text i are codes[offsets[i]:offsets[i + 1]].
    bounds: (
        np.ndarray
    )  # [start, end) byte offsets of each word in the concatenated texts.
    text_starts: np.ndarray  # Start byte offset of each text in the concatenated texts.

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)


def split_words(texts: list[bytes], separators: bytes) -> Words:
    """Split texts into maximal runs of non-separator bytes. ``separators`` must include the space character."""
    data = b" ".join([b"", *texts, b""]).lower()
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), np.bool_
    )
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    encoded = to_binary_array(
        data.translate(None, separators), sizes_to_offsets(bounds[:, 1] - bounds[:, 0])
    ).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(bounds[:, 0], text_starts)
    return Words(
        encoded.dictionary.to_numpy(False).tolist(),
        encoded.indices.to_numpy(),
        offsets,
        bounds,
        text_starts,
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence. An empty sequence hashes to 0."""
    mixed = (hashes + values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed
