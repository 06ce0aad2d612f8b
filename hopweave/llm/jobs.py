"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hopweave.llm import (
    chat,
    decontamination,
    language,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    secret_scan,
    toxicity,
    urls,
)
from hopweave.llm.columns import broadcast_if_small, literal_table
from hopweave.llm.secret_examples import generate_synthetic_findings
from hopweave.llm.sketches import Sketcher
from hopweave.llm.tables import read_corpus
from hopweave.plans.joins import lookup
from hopweave.plans.scratch import Saved, save

TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

# Larger conversations are hashed as a stream instead of collected into one row. The value does not affect the result.
MAX_COLLECTED_BYTES = 16 << 20

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
]


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer, located via the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each piece's position and token id checksum."""
    pieces = packing.tokenize_into_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and how many benchmark items they match."""
    documents, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on four of five folds, and predict the language of every document.

    A document with a null id is in no fold: it is excluded from training, and its ``held_out`` is null.
    """
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    )
    documents = read_corpus(spark, data_dir, "documents")
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_language(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on the labels table: first ``junk`` (quality 0), then ``toxic``."""
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"
    )
    return toxicity.train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, and predict junk and toxicity probabilities for every document."""
    scored = toxicity.score_toxicity(
        read_corpus(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    junk = F.col("toxicity")["junk"]
    toxic = F.col("toxicity")["toxic"]
    return scored.select(
        "doc_id",
        (toxic >= toxicity.THRESHOLD).alias("toxic"),
        toxic.alias("toxic_score"),
        junk.alias("junk_score"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 80% similarity on 4-word shingles, flagging each group's first."""
    documents = read_corpus(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, Sketcher(shingle_words=4))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return urls.apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors,
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials. ``redacted`` holds the redacted text, or null if no secrets were found."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    scanned = secret_scan.scan_secrets(
        read_corpus(spark, data_dir, "documents"), model, path="source"
    )
    n_secrets = F.size(F.filter("findings", lambda finding: finding["is_secret"]))
    return scanned.select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        n_secrets.alias("n_secrets"),
        "findings",
        F.when(n_secrets > 0, F.col("redacted")).alias("redacted"),
    )


def chat_digests(
    conversations: DataFrame, max_collected_bytes: int = MAX_COLLECTED_BYTES
) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and loss text with SHA-256.

    A single-segment conversation is hashed in the task that formats it. Only multi-segment text is shuffled again,
    because the built-in hash needs all of it in one row. Above ``max_collected_bytes``, segments are streamed through
    a Python worker instead, so no conversation has to fit in memory. Formatting alone needs neither of these steps.
    """
    turns = F.flatten(
        F.transform("windows", lambda window: chat.parse_new_turns(window=window))
    )
    loss_text = F.array_join(
        F.transform("windows", lambda window: chat.extract_loss_text(window=window)), ""
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    transcript = F.array_join(lines, "")
    hashes = F.struct(
        F.unhex(F.sha2(transcript, 256)).alias("spelled"),
        F.unhex(F.sha2("loss", 256)).alias("loss"),
    )

    segments = chat.format_segments(conversations).withColumns(
        {"turns": turns, "loss": loss_text}
    )
    segment_stats = segments.select(
        "conv_id",
        F.when(F.col("whole"), hashes).alias("hashes"),
        F.when(
            ~F.col("whole"), F.struct("segment", transcript.alias("spelled"), "loss")
        ).alias("part"),
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length(F.array_join("windows.text", "")).alias("formatted_chars"),
        F.size("windows").alias("n_windows"),
        F.array_max("windows.n_tokens").alias("most_tokens"),
    )
    size_bytes = F.expr(
        "sum(octet_length(concat_ws('', string(role), string(text))) + 2) AS size"
    )
    oversized = (
        conversations.groupBy("conv_id")
        .agg(size_bytes)
        .filter(F.col("size") > max_collected_bytes)
    )
    oversized = save(
        oversized.selectExpr(
            "struct(conv_id) AS conversation", "monotonically_increasing_id() AS stream"
        )
    )
    if oversized.rows:
        segment_stats = _digest_large_conversations(segment_stats, oversized)
    conversation_stats = segment_stats.groupBy("conv_id").agg(
        F.first("hashes").alias("hashes"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars", "n_windows")
        ),
        F.max("most_tokens").alias("most_tokens"),
    )

    def get_hex_digest(field: str) -> Column:
        return F.coalesce(
            F.lower(F.hex(f"hashes.{field}")),
            F.sha2(F.array_join(f"parts.{field}", ""), 256),
        )

    return conversation_stats.select(
        "conv_id",
        "n_turns",
        get_hex_digest("spelled").alias("turns_sha256"),
        "loss_chars",
        get_hex_digest("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
        "most_tokens",
    )


def _digest_large_conversations(segments: DataFrame, oversized: Saved) -> DataFrame:
    """Hash ``oversized(conversation, stream)`` incrementally, setting ``hashes`` and nulling ``part`` per segment."""

    def hash_partition(parts: Iterable[Row]) -> Iterator[tuple]:
        for stream_id, stream_parts in itertools.groupby(
            parts, key=lambda part: part.stream
        ):
            transcript_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for part in stream_parts:
                transcript_hash.update(part.spelled)
                loss_hash.update(part.loss)
            yield stream_id, (transcript_hash.digest(), loss_hash.digest())

    segments = segments.withColumn("conversation", F.struct("conv_id"))
    # Format the segments twice instead of saving them: Parquet would buffer hundreds of these wide rows at a time.
    segments = lookup(segments, broadcast_if_small(oversized), "conversation", "left")
    text_cols = (f"binary(part.{name}) AS {name}" for name in ("spelled", "loss"))
    parts = segments.filter("stream IS NOT NULL AND part IS NOT NULL").selectExpr(
        "stream", "part.segment", *text_cols
    )
    digests = (
        parts.repartition("stream")
        .sortWithinPartitions("stream", "segment")
        .rdd.mapPartitions(hash_partition)
    )
    digests = save(
        digests.toDF("stream bigint, streamed struct<spelled: binary, loss: binary>")
    )
    updated_cols = {
        "hashes": F.coalesce("hashes", "streamed"),
        "part": F.expr("if(stream IS NULL, part, NULL)"),
    }
    return lookup(segments, broadcast_if_small(digests), "stream", "left").withColumns(
        updated_cols
    )


def training_chats(
    spark: SparkSession, data_dir: str, tokens: int = chat.Budget.tokens
) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat.format_chats(
        read_corpus(spark, data_dir, "conversations"), chat.Budget(tokens)
    )


def file_licenses(
    spark: SparkSession, data_dir: str, path_column: str = "source"
) -> DataFrame:
    """Detect each document's licence from its own notice or the nearest licence file in an enclosing directory."""
    documents = read_corpus(spark, data_dir, "documents")
    return licenses.scan_licenses(documents.withColumn("path", F.col(path_column)))


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        sequence_packing,
        training_chats,
        similar_vectors,
        toxicity_scores,
        file_licenses,
        duplicate_groups,
        benchmark_overlap,
        language_id,
        secret_findings,
    )
}
