"""Secret scanning tests. All credentials are synthetic, derived from a hash, and grant no access."""

import hashlib
import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from hopweave.llm import jobs
from hopweave.llm.forest import FEATURE_SUBSET_FRACTION, Forest
from hopweave.llm.secret_examples import generate_synthetic_findings
from hopweave.llm.secret_scan import redact_secrets, scan_secrets, train_secret_model
from hopweave.plans.scratch import small_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document_table,
    random_text,
    with_conflicting_columns,
)
from tests.support.checks import assert_rows, executed_plan, rows

HEX = hashlib.sha1(b"made up").hexdigest()
FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

SECRETS = [
    ('größe token = "{}" ende', HEX),
    ("kalo password={} mine", HEX[:18]),
    ("kalo {}, mine", "AKIA" + HEX[:16].upper()),
    ("export GH={}\n", "ghp_" + HEX[:36]),
    ("postgres://admin:{}@db.internal/app", "p" + HEX[:11]),
    ("Authorization: Bearer {}", HEX.upper()[:20] + HEX[20:]),
    (
        "{}\nafter",
        f"-----BEGIN RSA PRIVATE KEY-----\n{HEX}\n{HEX.upper()}==\n-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    f"sha256: {HEX}{HEX[:24]}",
    'api_key = "your_api_key_here"',
    "password=${DATABASE_PASSWORD}",
    "token = getAccessTokenFromCache",
    "secret = urandom32(8)",
    "card 4000123412341234, mail kalo@example.org",
    "see https://example.org/docs/getting-started/index",
    "Donaudampfschifffahrtsgesellschaft: Kapitänsmütze",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_job_detects_only_token_assignments(spark, corpus):
    result_df = jobs.secret_findings(spark, corpus.folder)
    redacted = [
        (doc_id, *re.subn(r'(?<=token = ")[0-9a-f]{40}', "[SECRET]", text))
        for doc_id, text in corpus.texts()
    ]
    assert any(count for *_, count in redacted)
    expected = [
        (doc_id, count, text if count else None) for doc_id, text, count in redacted
    ]
    assert_rows(result_df.select("doc_id", "n_secrets", "redacted"), expected)
    assert not re.search("Exchange|Python", executed_plan(result_df))


def test_locates_secrets_without_false_positives(spark, model):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    scanned_rows = sorted(
        rows(scan_secrets(document_table(spark, list(enumerate(texts))), model))
    )
    detected_secrets = [
        [
            text[finding["start"] : finding["start"] + finding["length"]]
            for finding in findings
            if finding["is_secret"]
        ]
        for _, text, findings, _ in scanned_rows
    ]
    assert detected_secrets == [[value] for _, value in SECRETS] + [[]] * len(
        NON_SECRETS
    )
    assert [row[3] for row in scanned_rows] == [
        template.format("[SECRET]") for template, _ in SECRETS
    ] + NON_SECRETS


def test_recall_and_false_positive_rate_on_held_out_findings(spark, model):
    holdout_df = generate_synthetic_findings(spark, seed=1).withColumn(
        "text", F.concat("before", "value", "after")
    )
    redaction_rate = F.avg((F.col("redacted") != F.col("text")).cast("int"))
    rate_by_label = dict(
        rows(
            scan_secrets(holdout_df, model, "path")
            .groupBy("is_secret")
            .agg(redaction_rate)
        )
    )
    assert rate_by_label[True] >= 0.95 and rate_by_label[False] <= 0.05


def test_handles_edge_case_rows_and_thousands_of_secrets_per_document(spark, model):
    template = (random_text(1, 30) + " token={}\n") * 3000
    input_df = document_table(
        spark, [*EDGE_CASE_DOCUMENTS, (1, template.replace("{}", HEX))]
    )
    input_df = with_conflicting_columns(input_df, "findings").withColumn(
        "path", F.lit(None).cast("string")
    )
    expected = [
        (*row, "mine", "mine", None)
        for row in [*EDGE_CASE_DOCUMENTS, (1, template.replace("{}", "[SECRET]"))]
    ]
    assert_rows(redact_secrets(input_df, model, "path"), expected)
    assert_rows(
        scan_secrets(input_df.filter("text IS NULL"), model).select(
            "findings", "redacted"
        ),
        [((), None)],
    )
    assert scan_secrets(document_table(spark, []), model).count() == 0


def test_model_trains_on_custom_labels(spark):
    label_by_path = {"app/main.py": True, "tests/main.py": False, None: None}
    findings = [
        (path, "key=", HEX[n : n + 16], None, label)
        for path, label in label_by_path.items()
        for n in range(20)
    ]
    custom_model = train_secret_model(
        small_table(spark, findings, FINDING_SCHEMA), trees=40, depth=2
    )
    files_df = small_table(
        spark,
        [(path, f"key={HEX[-16:]}") for path in label_by_path if path],
        "path string, text string",
    )
    expected = [("app/main.py", "key=[SECRET]"), ("tests/main.py", f"key={HEX[-16:]}")]
    assert_rows(redact_secrets(files_df, custom_model, "path"), expected)
    with pytest.raises(ValueError, match="no labelled finding"):
        train_secret_model(small_table(spark, [], FINDING_SCHEMA))


def test_forest_expression_matches_mllib_model(spark):
    examples_df = spark.range(0, 300, 1, 1).selectExpr(
        "array(sin(id), cos(3 * id)) features", "sin(id) > cos(id) label"
    )
    vectors_df = examples_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    mllib_model = RandomForestClassifier(
        numTrees=5, maxDepth=4, featureSubsetStrategy=FEATURE_SUBSET_FRACTION, seed=0
    ).fit(vectors_df)
    scored_df = examples_df.select(
        "features",
        Forest.train(examples_df, 5, 4).probabilities(F.array("features"))[0],
    )
    for features, probability in scored_df.collect():
        assert probability == pytest.approx(
            mllib_model.predictProbability(Vectors.dense(features))[1]
        )
