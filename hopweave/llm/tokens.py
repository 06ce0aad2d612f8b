"""Token ids from a ``tokenizers`` vocabulary, with each distinct word of a chunk encoded only once."""

import json
import os
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from hopweave.llm.batches import (
    distinct,
    sizes_to_offsets,
    concat_ranges,
    to_binary_array,
)

WORDS_PER_CALL = 256

# Ranked merging takes quadratic time on a very long word.
MAX_RANKED_CALL_LENGTH = 1 << 14

# How byte-level tokenizers split a text before merging, and the bytes that their vocabularies spell as themselves.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# First bytes of characters that surely are no white space. In UTF-8, C2 and E1 to E3 start some that are.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256),
    [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
)


class Encoder:
    """The tokenizer with the JSON ``definition``. It adds no special tokens, and neither truncates nor pads.

    With ``special_as_text``, the spelling of a special token inside a text is encoded as ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._definition = definition
        self._special_as_text = special_as_text
        settings = json.loads(definition)
        self._by_word = _supports_wordwise_encoding(settings)
        self._token_bytes = _token_bytes(Tokenizer.from_str(definition).get_vocab())
        self._ranks = _merge_ranks(settings) if self._by_word else None
        # Added tokens are known to ``tokenizers`` alone, and the libraries may class recent characters differently.
        additions = [
            re.escape(token["content"].encode()) for token in settings["added_tokens"]
        ]
        self._unusual = re.compile(b"|".join([rb"[\xe0-\xff]", *additions]))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of valid UTF-8 texts laid end to end, and the offsets at which each text's ids start."""
        if not self._by_word:
            return self._encode_whole(texts)
        data = b"".join(texts)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        cuts = distinct(np.concatenate([text_starts, _word_starts(data)]))
        coded = to_binary_array(data, cuts).dictionary_encode()
        ids, offsets = self._encode_words(coded.dictionary.to_numpy(False).tolist())
        codes = coded.indices.to_numpy()
        sizes = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(cuts, text_starts)],
        )

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, and tell their ids apart by the bytes that each id stands for."""
        data = b"".join(words)
        starts = sizes_to_offsets([len(word) for word in words])
        opens_call = ~np.isin(starts, _word_starts(data))
        opens_call[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            [data[start:end] for start, end in pairwise(starts[opens_call])]
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), starts)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode_one(text) for text in texts]
        return np.concatenate([np.empty(0, "<u4"), *ids]), sizes_to_offsets(
            [len(each) for each in ids]
        )

    def _encode_one(self, text: bytes) -> np.ndarray:
        if (
            self._ranks
            and len(text) <= MAX_RANKED_CALL_LENGTH
            and not self._unusual.search(text)
        ):
            return self._ranked.encode_to_numpy(text.decode(), disallowed_special=())
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            "<u4",
        )

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        """The same merges in a library that keeps no track of offsets, and is about three times as fast."""
        return tiktoken.Encoding(
            "ranked",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer


def _word_starts(data: bytes) -> np.ndarray:
    """The spaces that precede a visible character. A byte-level tokenizer starts a new token at each."""
    values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(values[:-1] == ord(" "))
    return spaces[_IS_VISIBLE_LEAD_BYTE[values[spaces + 1]]]


def _token_bytes(vocabulary: dict[str, int]) -> np.ndarray:
    """How many bytes each id stands for in a byte-level vocabulary, which spells a byte as one character."""
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def _supports_wordwise_encoding(settings: dict) -> bool:
    """Whether a tokenizer gives the same ids word by word as for a whole text."""
    splitter = settings["pre_tokenizer"] or {}
    byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    alters_text = (
        settings["normalizer"]
        or splitter.get("add_prefix_space")
        or settings["model"].get("dropout")
    )
    plain_additions = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in settings["added_tokens"]
    )
    return bool(byte_level and plain_additions and not alters_text)


def _merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the model is a byte-pair encoding whose ids rise with the order of merging."""
    model = settings["model"]
    if (
        model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    ):
        return None
    others = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    spelling = {byte: byte for byte in _PRINTABLE_BYTES} | dict(enumerate(others, 256))
    ids = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, spelling), *merged]
    if not ids.keys() >= set(tokens) or any(
        ids[first] >= ids[second] for first, second in pairwise(merged)
    ):
        return None
    return {token.translate(spelling).encode("latin-1"): ids[token] for token in tokens}
