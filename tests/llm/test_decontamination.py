import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hopweave.llm import decontamination, jobs, jobs_sql
from hopweave.llm.decontamination import WindowSet, decontaminate, find_contamination
from hopweave.llm.words import NOT_ALPHANUMERIC, split_words
from hopweave.plans.scratch import small_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    Corpus,
    document_table,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_matches_sql, assert_rows, executed_plan

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def test_job_matches_reference_sql_without_shuffle(spark, data_root):
    corpus = Corpus(data_root / "sf0.001")
    result_df = jobs.benchmark_overlap(spark, corpus.folder)
    assert_matches_sql(result_df, corpus, jobs_sql.BENCHMARK_OVERLAP)
    assert result_df.filter(
        "contaminated"
    ).count() > 0 and "Exchange" not in executed_plan(result_df)


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 150])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, bytes_per_pass
):
    rng = random.Random(8)

    def generate_text(n_words):
        return "".join(
            rng.choice("abcDé7") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(2, 9))) for item_id in range(25)]
    items += [
        (None, "42"),
        (3, "a a a"),
        (3, "a a a"),
        (30, None),
        (31, "?!"),
        (32, EDGE_CASE_DOCUMENTS[5][1][-60:]),
    ]
    docs = [
        *((doc_id, generate_text(rng.randint(0, 30))) for doc_id in range(300)),
        *EDGE_CASE_DOCUMENTS,
    ]
    input_df = with_conflicting_columns(document_table(spark, docs), "spans", "n_hit")
    result_df = find_contamination(
        input_df, small_table(spark, items, ITEM_SCHEMA), 4, bytes_per_pass
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in docs
    ]
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination, "extend_hash", lambda hashes, values: np.zeros_like(hashes)
    )
    windows = WindowSet(pa.table({"item_id": ["1", "2"], "text": [b"a b c", b"z"]}), 3)
    starts, lengths, _ = windows.occurrences(
        split_words([b"a b d a b", b"c a b c z"], NOT_ALPHANUMERIC)
    )
    assert set(zip(starts.tolist(), lengths.tolist())) == {(6, 3), (9, 1)}


def test_removes_only_contaminated_documents_or_spans(spark):
    leaked_text = random_text(1, 12)
    clean_docs = [(2, None), (3, ""), (None, random_text(2, 12))]
    input_df = with_conflicting_columns(
        document_table(
            spark,
            [(1, f"Früh: {leaked_text.upper()}, spät {leaked_text}"), *clean_docs],
        ),
        "n_hit",
    )
    benchmark_df = small_table(spark, [(1, leaked_text)], ITEM_SCHEMA)
    assert_rows(
        decontaminate(input_df, benchmark_df),
        [(*row, "mine", "mine") for row in clean_docs],
    )
    assert_rows(
        decontaminate(input_df, benchmark_df, "spans").select("doc_id", "text"),
        [(1, "Früh: , spät "), *clean_docs],
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            document_table(spark, [(1, "a b")]), small_table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            document_table(spark, []), small_table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
