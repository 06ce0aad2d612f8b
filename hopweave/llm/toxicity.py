"""Multi-label toxicity classification using a chain of linear classifiers over words and word stems."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.batches import (
    iter_chunks,
    distinct,
    to_list_array,
    map_texts,
    list_array_to_matrix,
    offsets_to_segment_ids,
    matrix_to_list_array,
    encode_utf8,
)
from hopweave.llm.chains import Features, LinearModel, fit_chain, predict_chain
from hopweave.llm.words import NOT_ALPHANUMERIC, Words, split_words
from hopweave.plans.ordering import top_per_group
from hopweave.plans.scratch import save

MAX_LABELLED_ROWS = 20_000
TERMS_PER_CATEGORY = 1000
FOLDS = 3
THRESHOLD = 0.5

# Prefix lengths in bytes. A word's terms are the word itself plus these prefixes, which match its inflected forms.
STEM_BYTES = (3, 4, 5, 6, 7, 8)
SHAPE_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain, with its ``categories`` in chain order and the ``terms`` used as features."""

    categories: list[str]
    terms: np.ndarray
    chain: list[LinearModel]

    def scores(self, text: str | Column) -> Column:
        """Return a map column of category to probability for the full text. Texts with no words score 0."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            words = split_words(texts, NOT_ALPHANUMERIC)
            has_words = np.diff(words.offsets) > 0
            return matrix_to_list_array(
                predict_chain(self.chain, _extract_features(words, self.terms))
                * has_words[:, None]
            )

        return F.map_from_arrays(
            F.lit(self.categories), map_texts(score_batch, text, "array<double>")
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_LABELLED_ROWS,
    terms_per_category: int = TERMS_PER_CATEGORY,
    lasso: float = 0.5,
) -> ToxicityModel:
    """Train a classifier chain on ``documents(doc_id, text)`` and ``labels(doc_id, ...)``.

    ``categories`` lists the binary label columns in chain order. The models are fitted on a pseudo-random sample of
    at most ``max_rows`` labelled documents. Spark counts terms over the full texts and selects the most discriminative
    ones per category; term presence is collected to the driver only for those.

    Null labels are treated as unknown, and conflicting labels for an id resolve to the maximum. Duplicate texts count
    once and are assigned to the same fold. A category with no positive examples scores near 0.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.array(*(F.max(F.col(name).cast("int")) for name in categories)).alias(
            "labels"
        )
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    sample = save(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "labels")
        .distinct()
    )
    terms = _select_discriminative_terms(
        sample.frame, len(categories), terms_per_category
    )
    features, targets, folds = _collect_training_data(
        sample.frame, terms, len(categories), max_rows
    )
    sample.discard()
    return ToxicityModel(
        list(categories), terms, fit_chain(features, targets, folds, lasso)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, a map of category to probability.

    Requires no shuffle. A null or empty ``text`` scores 0 in every category, and duplicate rows get identical scores.
    """
    return documents.withColumn("toxicity", model.scores("text"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to rows whose ``text`` scores below ``threshold`` in all ``categories``. Null texts are kept."""
    flagged_scores = F.map_filter(
        model.scores("row.text"),
        lambda name, score: name.isin(*categories) & (score >= threshold),
    )
    scored = documents.select(F.struct("*").alias("row")).withColumn(
        "reached", flagged_scores
    )
    return scored.filter(F.size("reached") == 0).select("row.*")


def _extract_terms(words: Words) -> np.ndarray:
    """Return one row of terms per vocabulary word: each stem's bytes packed into an integer, then the word's hash."""
    prefixes = np.array(words.vocabulary, "S8").view("<u8")
    stems = prefixes[:, None] & np.array(
        [256**size - 1 for size in STEM_BYTES], np.uint64
    )
    return np.column_stack([stems, words.vocabulary_hashes()]).view(np.int64)


def _distinct_text_term_pairs(
    words: Words, term_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term code) pairs.

    ``term_codes`` has the same shape as the output of ``_extract_terms``, with -1 for terms that have no code.
    """
    has_terms = (term_codes >= 0).any(axis=1)[words.codes]
    text_ids, word_codes = np.divmod(
        distinct(
            offsets_to_segment_ids(words.offsets)[has_terms] << 32
            | words.codes[has_terms]
        ),
        1 << 32,
    )
    codes = term_codes[word_codes]
    return np.divmod(distinct((text_ids[:, None] << 32 | codes)[codes >= 0]), 1 << 32)


def _extract_features(words: Words, terms: np.ndarray) -> Features:
    """Build sparse presence features for ``terms`` and dense features for length, lexical diversity and word-byte ratio."""
    vocab_terms = _extract_terms(words)
    codes = (
        pc.index_in(vocab_terms.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(vocab_terms.shape)
    )
    word_counts = np.diff(words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    distinct_counts = np.bincount(
        distinct(text_ids << 32 | words.codes) >> 32, minlength=len(word_counts)
    )
    word_bytes = np.bincount(
        text_ids, words.bounds[:, 1] - words.bounds[:, 0], len(word_counts)
    )
    dense_features = [
        1 / np.sqrt(word_counts + 1),
        distinct_counts / (word_counts + 1),
        word_bytes / np.diff(words.text_starts),
    ]
    return Features(
        *_distinct_text_term_pairs(words, codes),
        len(terms),
        np.column_stack(dense_features),
    )


def _select_discriminative_terms(
    sample: DataFrame, num_categories: int, limit: int
) -> np.ndarray:
    """Select the top ``limit`` terms per category by the standardised residual of their positive document count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_positive, row_offset = list_array_to_matrix(batch["labels"]) > 0, 0
            for chunk in iter_chunks(batch["text"]):
                words = split_words(chunk, NOT_ALPHANUMERIC)
                vocab_terms = _extract_terms(words)
                encoded = pa.array(vocab_terms.ravel()).dictionary_encode()
                text_ids, term_codes = _distinct_text_term_pairs(
                    words, encoded.indices.to_numpy().reshape(vocab_terms.shape)
                )
                subsets = [
                    term_codes,
                    *(
                        term_codes[mask[row_offset + text_ids]]
                        for mask in is_positive.T
                    ),
                ]
                counts = [
                    np.bincount(subset, minlength=len(encoded.dictionary))
                    for subset in subsets
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", *count_columns]
                )
                row_offset += len(chunk)

    count_columns = ["total", *(f"positive_{index}" for index in range(num_categories))]
    positive_rates = sample.agg(
        *(
            F.avg(F.expr(f"if(labels[{index}] > 0, 1, 0)"))
            for index in range(num_categories)
        )
    ).first()
    counts = sample.mapInArrow(
        count_terms, ", ".join(f"{name} long" for name in ["term", *count_columns])
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    residuals = [
        F.when(
            F.col(name) > 1,
            (F.col(name) - F.col("total") * (rate or 0)) / F.sqrt("total"),
        )
        for name, rate in zip(count_columns[1:], positive_rates)
    ]
    scored = counts.select(
        "term", F.posexplode(F.array(*residuals)).alias("category", "excess")
    ).filter("excess > 0")
    top_terms = top_per_group(scored, ["category"], [F.desc("excess"), "term"], limit)
    return distinct(top_terms.select("term").toArrow()["term"].to_numpy())


def _collect_training_data(
    sample: DataFrame, terms: np.ndarray, num_categories: int, max_rows: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and fold assignments to the driver."""

    def extract_batch_features(texts: list[bytes]) -> pa.Array:
        features = _extract_features(split_words(texts, NOT_ALPHANUMERIC), terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        fields = [
            to_list_array(offsets, features.columns.astype(np.int32)),
            matrix_to_list_array(features.dense),
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "shape"])

    features_col = map_texts(
        extract_batch_features, "text", "struct<terms array<int>, shape array<double>>"
    )
    training_df = sample.select(
        "labels", F.xxhash64("text").alias("draw"), features_col.alias("features")
    )
    table = (
        training_df.select("labels", "draw", "features.*")
        .orderBy("draw", "labels")
        .limit(max_rows)
        .toArrow()
    )
    if not table.num_rows:
        empty = np.empty(0, np.int64)
        return (
            Features(empty, empty, 0, np.empty((0, SHAPE_FEATURES))),
            np.empty((0, num_categories)),
            empty,
        )
    term_lists = table["terms"].combine_chunks()
    row_indices = term_lists.value_parent_indices().to_numpy().astype(np.int32)
    col_indices = term_lists.flatten().to_numpy()
    targets = list_array_to_matrix(table["labels"]).astype(float).clip(0, 1)
    return (
        Features(
            row_indices, col_indices, len(terms), list_array_to_matrix(table["shape"])
        ),
        targets,
        table["draw"].to_numpy() % FOLDS,
    )
