"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the corpus tables. All but the
last preserve the input columns. Rows with null or empty text pass every filter and are packed as a single EOS token;
rows that contain words are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm.decontamination import decontaminate
from hopweave.llm.jobs import default_tokenizer, build_toxicity_model
from hopweave.llm.near_duplicates import drop_near_duplicates
from hopweave.llm.packing import pack_pieces, tokenize_into_pieces
from hopweave.llm.secret_examples import generate_synthetic_findings
from hopweave.llm.secret_scan import redact_secrets, train_secret_model
from hopweave.llm.tables import read_corpus
from hopweave.llm.toxicity import drop_toxic
from hopweave.plans.scratch import compute_and_save


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir), ["toxic"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and adjust ``n_chars`` by the change in length. No rows are dropped."""
    model = train_secret_model(generate_synthetic_findings(spark))
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), model, path="source"
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids`` and position in a sequence."""
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared scratch space."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = compute_and_save(stage, spark, docs, sf_dir)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs
