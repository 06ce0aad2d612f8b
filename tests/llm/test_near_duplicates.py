import random

import numpy as np
import pytest

from hopweave.llm import jobs, near_duplicates
from hopweave.llm.batches import list_array_to_matrix
from hopweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hopweave.llm.sketches import Sketcher
from tests.llm import brute
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document_table,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_rows


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def test_job_matches_brute_force(spark, corpus):
    groups_df = jobs.duplicate_groups(spark, corpus.folder)
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(groups_df, brute.duplicate_groups(corpus.texts(), 4))


def test_no_false_negatives_with_many_pairs_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 40_000)
    rng = random.Random(7)
    texts = [random_text("copy", 50)] * 300
    for i in range(300):
        words = numbered_words("", 0, 100).split()
        for position in rng.sample(range(5, 96, 5), 3):
            words[position] = rng.choice(["x", "x", f"own{i}"])
        texts.append(" ".join(words))
    chain = [numbered_words("chain", 9 * step, 9 * step + 100) for step in range(25)]
    boundary_texts = [
        numbered_words("a", 0, 84),
        numbered_words("a", 0, 104),
        numbered_words("b", 0, 83),
        numbered_words("b", 0, 104),
    ]
    texts += (
        chain + boundary_texts + ["Short one", "short\tONE", "short one more", "É", "é"]
    )
    rng.shuffle(texts)
    docs = [*enumerate(texts, -50), *EDGE_CASE_DOCUMENTS, (None, texts[0])]
    expected = brute.duplicate_groups(docs, 5)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 250
    assert_rows(
        near_duplicate_groups(
            with_conflicting_columns(
                document_table(spark, docs), "node", "digest", "kept"
            )
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 200)
    docs = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (2, text.upper()),
        (None, text),
        (4, None),
        (4, None),
    ]
    input_df = with_conflicting_columns(
        document_table(spark, [*docs, (None, "alone"), (None, "alone")]),
        "row",
        "identity",
        "text_hash",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "identity"),
        [(2, "mine"), (4, "mine"), (4, "mine"), (None, "mine")],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(document_table(spark, [])).count() == 0


@pytest.mark.parametrize("shared, error", [(800, 0.035), (950, 0.02), (1000, 0)])
def test_sketches_estimate_high_similarity_within_tolerance(shared, error):
    sketcher = Sketcher(shingle_words=1)
    texts = [
        numbered_words(pair, 0, size).encode()
        for pair in range(200)
        for size in (1000, shared)
    ]
    signatures = sketcher.signatures(texts)
    sketches = list_array_to_matrix(signatures.field("sketch")).view(np.uint64)
    bands = list_array_to_matrix(signatures.field("bands"))
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    assert (
        np.sqrt(np.mean((sketcher.similarity(hamming_distances) - shared / 1000) ** 2))
        <= error
    )
    assert hamming_distances.max() <= sketcher.most_differing_bits
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
        (shared / 1000) ** 5, abs=0.02
    )
