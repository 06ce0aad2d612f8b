import itertools
import math
import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hopweave.llm import jobs
from hopweave.llm.packing import (
    pack_pieces,
    assemble_sequences,
    pack_sum_of_squares,
    tokenize_into_pieces,
)
from hopweave.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document_table,
    with_conflicting_columns,
)
from tests.support.checks import assert_rows, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "a",
    "Zé",
    "'s",
    "'",
    "7",
    "?!",
    "世",
    "🌍",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(jobs.default_tokenizer()).read_text("utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def expected_chunks(tokenizer, texts, capacity=2048):
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def sequence_lengths(packed_df):
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_job_packs_all_tokens_near_optimally(spark, corpus, tokenizer):
    packed_df = jobs.sequence_packing(spark, corpus.folder)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_chunks(tokenizer, corpus.texts())
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 2


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    input_df = with_conflicting_columns(
        document_table(spark, EDGE_CASE_DOCUMENTS), "pieces", "length"
    )
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(input_df, jobs.default_tokenizer()),
        "serial",
        "row",
        "offset",
    )
    packed_df = pack_pieces(pieces_df, shard_size=100)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_chunks(tokenizer, EDGE_CASE_DOCUMENTS),
    )
    assert max(sequence_lengths(packed_df)) <= 2048
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    for sequence_id, offset, ids, serial in rows(
        packed_df.select("sequence_id", "offset", "ids", "serial")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids) and serial == "mine"


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed_df = pack_pieces(
        spark.range(6000).selectExpr("7 AS doc_id", "5L AS length"),
        capacity=10,
        shard_size=1000,
    )
    assert 3000 <= len(sequence_lengths(packed_df)) <= 3006
    assert (
        max(
            Counter(
                sequence_id % 6
                for (sequence_id,) in rows(packed_df.select("sequence_id"))
            ).values()
        )
        < 1200
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_into_pieces(
                    document_table(spark, []), jobs.default_tokenizer()
                )
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            spark.range(1).selectExpr("explode(array(NULL, 0, 5, 11)) AS length"),
            capacity=10,
        )


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps = []
    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if not candidates:
            gaps.append(12)
        assert offset == 12 - gaps[bin_index] <= 12 - length
        gaps[bin_index] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates or [gaps]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_rank_based_bpe_matches_tokenizer_for_all_supported_characters(
    encoder, tokenizer
):
    texts = [f"a{c}b {c}{c}1{c} {c} .{c}\n{c} x" for c in map(chr, range(0x800))] + [
        "x" * 50_000
    ]
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_supports_custom_tokenizers_and_special_tokens_as_text():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode_texts(Encoder(tokenizer_json), ["Two  Words", ""]) == [expected, []]
    literal_encoder = Encoder(
        Path(jobs.default_tokenizer()).read_text("utf-8"), special_as_text=True
    )
    assert 50256 not in encode_texts(literal_encoder, ["a <|endoftext|> b"])[0]
