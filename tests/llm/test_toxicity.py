"""Toxicity classifier tests. The insults and threats are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopweave.llm import jobs
from hopweave.llm.chains import (
    Features,
    fit_chain,
    fit_linear,
    predict_out_of_fold,
    predict_chain,
)
from hopweave.llm.tables import read_corpus
from hopweave.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from hopweave.plans.scratch import small_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document_table,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_rows, rows

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def model(spark):
    texts = list(EDGE_CASE_DOCUMENTS)
    labels = [(None, 1, 1, 1), (9001, 0, 0, 0), (9007, None, 0, 0), (77_777, 1, 1, 1)]
    for doc_id in range(400):
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 7 == 0
        texts.append(
            (
                doc_id,
                random_text(doc_id, 40)
                + f" Blorg{random_text(doc_id, 1)}!" * is_insult
                + " zapzap" * is_threat,
            )
        )
        labels += [
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat)),
            (doc_id, 0, None, 0),
        ]
    return train_toxicity_model(
        document_table(spark, texts),
        small_table(spark, labels, LABEL_SCHEMA),
        CATEGORIES,
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_corpus(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 4 > 0").withColumn(
        "junk", 1 - F.col("quality")
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, train_df, ["junk", "toxic"])
    )
    holdout_df = scored_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    rate_by_label = dict(
        rows(holdout_df.groupBy("toxic").agg(F.expr("avg(int(toxicity.toxic >= 0.5))")))
    )
    assert rate_by_label[1] >= 0.8 and rate_by_label[0] <= 0.005


def test_job_scores_every_document(spark, corpus):
    predictions = dict(
        rows(jobs.toxicity_scores(spark, corpus.folder).select("doc_id", "toxic"))
    )
    assert predictions.keys() == dict(corpus.texts()).keys()
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["toxic"]
                for label in corpus.records("labels")
            ]
        )
        >= 0.98
    )


def test_distinguishes_categories_in_unseen_word_forms_and_at_end_of_long_text(
    spark, model
):
    texts = [
        (1, random_text("a", 40)),
        (2, random_text("b", 40) + " BLORGest"),
        (3, random_text("c", 20_000) + " zapzap"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(document_table(spark, texts), "toxicity"), model
    )
    flags_df = scored_df.select(
        "doc_id", *(F.col("toxicity")[name] >= 0.5 for name in CATEGORIES)
    )
    assert_rows(
        flags_df,
        [(1, False, False, False), (2, True, False, True), (3, False, True, True)],
    )


def test_edge_case_rows_pass_through_unchanged(spark, model):
    input_df = with_conflicting_columns(
        document_table(spark, [*EDGE_CASE_DOCUMENTS, (1, "blorgka")]), "row", "reached"
    )
    assert_rows(
        drop_toxic(input_df, model, ["toxic"]),
        [(*row, "mine", "mine", "mine") for row in EDGE_CASE_DOCUMENTS],
    )
    assert_rows(
        score_toxicity(document_table(spark, EDGE_CASE_DOCUMENTS[:3]), model).select(
            "toxicity.toxic"
        ),
        [(0.0,)] * 3,
    )
    assert drop_toxic(document_table(spark, []), model, ["toxic"]).count() == 0


def test_model_without_labels_drops_no_documents(spark):
    docs_df = document_table(spark, [(1, "blorg")])
    empty_model = train_toxicity_model(
        docs_df, small_table(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs_df, empty_model, CATEGORIES).count() == 1


def test_out_of_fold_predictions_do_not_leak_labels():
    # Each row has a unique feature, so a model can memorize its label but cannot generalize.
    row_ids = np.arange(60)
    features = Features(row_ids, row_ids, 60, np.empty((60, 0)))
    labels = (row_ids % 2).astype(float)
    assert (
        np.abs(fit_linear(features, labels, 0.1).predict(features) - labels).max() < 0.3
    )
    assert predict_out_of_fold(features, labels, row_ids % 3, 0.1) == pytest.approx(
        0.5, abs=0.1
    )


def test_classifier_chain_uses_earlier_category_as_feature():
    # The second category equals the first, but is unlabelled wherever feature 0 occurs.
    row_ids = np.arange(400)
    features = Features(row_ids, row_ids % 20, 20, np.empty((400, 0)))
    first_labels = (row_ids % 20 < 10).astype(float)
    chain = fit_chain(
        features,
        np.column_stack([first_labels, np.where(row_ids % 20, first_labels, np.nan)]),
        row_ids % 3,
        0.5,
    )
    assert predict_chain(chain, features)[0, 1] > 0.9
