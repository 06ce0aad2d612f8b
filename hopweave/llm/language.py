"""Language identification using a bidirectional recurrent network that classifies every byte of a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import (
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    matrix_to_list_array,
    encode_utf8,
)
from hopweave.llm.columns import broadcast_if_small
from hopweave.llm.gru import PADDING_ID, ByteGru
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import save

UNDETERMINED = "und"

# The network processes text in consecutive windows of this size, during both training and inference.
WINDOW_BYTES = 64
WINDOWS_PER_STEP = 96
WINDOWS_PER_BATCH = 1024
EXCERPT_BYTES = 1024
LEARNING_RATE = 0.03

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each output class. ``network`` is None if there was no training data."""

    languages: list[str]
    network: ByteGru | None

    def label_positions(self, text: bytes) -> np.ndarray:
        """Return ``[byte, language]`` probabilities for one text, which show where its language changes."""
        windows, _ = _split_byte_windows([text])
        return (
            self.network.probabilities(windows.T)
            .transpose(2, 0, 1)
            .reshape(-1, len(self.languages))[: len(text)]
        )

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return ``[text, language]`` probabilities, mean-pooled over the bytes of each text."""
        windows, text_indices = _split_byte_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH)
            batch = np.ascontiguousarray(windows[batch_slice].T)
            mask = (batch != PADDING_ID).astype(np.float32)
            np.add.at(
                sums,
                text_indices[batch_slice],
                np.einsum("plw,pw->lw", self.network.probabilities(batch), mask).T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def train_language_model(
    examples: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    steps: int = 250,
    hidden_size: int = 8,
    embedding_size: int = 8,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``examples(text, lang)``, skipping rows with a null language or no letters.

    The network is fitted on a pseudo-random sample of about ``rows_per_language`` texts per language, capped at
    ``max_rows`` in total. Each text contributes an excerpt of ``EXCERPT_BYTES`` at a pseudo-random offset. The sample
    is independent of row order and partitioning, and languages are sampled uniformly. Increase ``hidden_size`` when
    training on many languages.
    """
    valid_examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    sample_hash = F.xxhash64("text", F.lit(seed)).alias("draw")
    hashed_examples = valid_examples.select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text"), sample_hash
    )
    language_stats = save(
        hashed_examples.groupBy("lang").agg(
            F.count("*").alias("texts"), F.min("draw").alias("first_draw")
        )
    )
    # Estimate each text's rank in hash order within its language, avoiding a per-language sort.
    approx_rank = F.expr("(double(draw) - first_draw) / pow(2, 64) * texts").alias(
        "place"
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - EXCERPT_BYTES + 1, F.lit(1))) + 1
    )
    excerpts = lookup(
        hashed_examples, broadcast_if_small(language_stats), "lang"
    ).filter(approx_rank < rows_per_language)
    excerpts = excerpts.select(
        approx_rank, "lang", F.substring("text", start, EXCERPT_BYTES).alias("text")
    ).distinct()
    table = excerpts.orderBy(excerpts.columns).limit(max_rows).toArrow()
    table = table.sort_by([("lang", "ascending"), ("text", "ascending")])
    language_stats.discard()
    if not table.num_rows:
        return LanguageModel([], None)

    labels = table["lang"].combine_chunks().dictionary_encode()
    network = ByteGru(len(labels.dictionary), hidden_size, embedding_size, seed)
    batches = _iter_training_batches(
        table["text"].to_pylist(),
        labels.indices.to_numpy(),
        np.random.default_rng(seed),
    )
    network.train(
        batches, np.linspace(LEARNING_RATE, 0, steps, endpoint=False).tolist()
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, its probability ``score`` and the ``lang_scores`` map.

    All bytes are weighted equally regardless of text length, and ties go to the language that sorts first. Null texts
    and texts with no letters get ``und``, a score of 0 and a null map, as do all texts if the model is untrained. All
    rows are preserved and no shuffle is needed. Existing columns with the same names are overwritten.
    """
    if model.network is None:
        scores = F.lit(None).cast("map<string, double>")
    else:
        pooled_probs = map_texts(
            lambda texts: matrix_to_list_array(model.pooled(texts)),
            "text",
            "array<double>",
        )
        scores = F.when(
            F.col("text").rlike(_LETTER),
            F.map_from_arrays(F.lit(model.languages), pooled_probs),
        )
    probs = F.map_values("lang_scores")
    top_language = F.get(
        F.map_keys("lang_scores"),
        F.array_position(probs, F.array_max(probs)).cast("int") - 1,
    )
    return documents.withColumn("lang_scores", scores).withColumns(
        {
            "lang_pred": F.coalesce(top_language, F.lit(UNDETERMINED)),
            "score": F.coalesce(F.array_max(probs), F.lit(0.0)),
        }
    )


def _split_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``[window, byte]`` matrix and the text index of each window. Each text's last window is padded."""
    sizes = np.array([len(text) for text in texts], np.int64)
    window_offsets = sizes_to_offsets(-(-sizes // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, PADDING_ID, np.uint16)
    for start, text in zip((window_offsets * WINDOW_BYTES).tolist(), texts):
        padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, WINDOW_BYTES), offsets_to_segment_ids(window_offsets)


def _iter_training_batches(
    texts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield ``(windows, labels)`` batches indefinitely. ``texts`` must be sorted by label.

    Some windows are truncated and padded to mimic the last window of a text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([len(text) for text in texts])
    label_offsets = sizes_to_offsets(np.bincount(labels))
    while True:
        batch_labels = rng.integers(len(label_offsets) - 1, size=WINDOWS_PER_STEP)
        text_indices = rng.integers(
            label_offsets[batch_labels], label_offsets[batch_labels + 1]
        )
        target_sizes = np.minimum(
            rng.integers(4, 4 * WINDOW_BYTES, WINDOWS_PER_STEP), WINDOW_BYTES
        )
        sizes = np.minimum(
            target_sizes, offsets[text_indices + 1] - offsets[text_indices]
        )
        starts = rng.integers(
            offsets[text_indices], offsets[text_indices + 1] - sizes + 1
        )
        windows = np.full((WINDOWS_PER_STEP, WINDOW_BYTES), PADDING_ID, np.uint16)
        windows[np.arange(WINDOW_BYTES) < sizes[:, None]] = data[
            concat_ranges(starts, sizes)
        ]
        yield windows.T, batch_labels
