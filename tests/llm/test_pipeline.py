import re

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hopweave.llm.jobs import default_tokenizer
from hopweave.plans.scratch import materialize, small_table
from tests.llm import brute
from tests.llm.support import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.llm.test_decontamination import brute_force_contamination
from tests.support.checks import assert_rows, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, folder):
            assert ", ".join(map(" ".join, docs_df.dtypes)) == DOCUMENT_SCHEMA
            assert docs_df.filter("n_chars <> length(text)").count() == 0
            stage_inputs.append(dict(rows(docs_df.select("doc_id", "text"))))
            return stage(spark, docs_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, corpus.folder)
    raw, non_toxic, deduplicated, decontaminated, redacted = stage_inputs

    assert raw == dict(corpus.texts()) and non_toxic.items() < raw.items()
    assert (
        np.mean(
            [
                (label["doc_id"] in non_toxic) != label["toxic"]
                for label in corpus.records("labels")
            ]
        )
        >= 0.98
    )
    assert deduplicated == {
        doc_id: non_toxic[doc_id]
        for doc_id, *_, is_kept in brute.duplicate_groups(list(non_toxic.items()), 5)
        if is_kept
    }
    benchmark_items = [
        (row["item_id"], row["text"]) for row in corpus.records("benchmark")
    ]
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not brute_force_contamination(text, benchmark_items, 10)[1]
        }
        != deduplicated
    )
    assert redacted == {
        doc_id: re.sub(r'(?<=token = ")[0-9a-f]{40}', "[SECRET]", text)
        for doc_id, text in decontaminated.items()
    }
    assert redacted != decontaminated

    ids_by_doc = {}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, _, piece in sorted(rows(packed_df.select("doc_id", "piece", "ids"))):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4").tolist())
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == redacted


def test_edge_case_rows_pass_all_stages(spark, corpus):
    edge_case_rows = [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    docs_df = with_conflicting_columns(
        small_table(spark, edge_case_rows, DOCUMENT_SCHEMA),
        "row",
        "toxicity",
        "n_hit",
        "findings",
        "length",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus.folder))
    assert_rows(docs_df, {(*row, *["mine"] * 6) for row in edge_case_rows})
    assert corpus_pipeline.pack_sequences(spark, docs_df, corpus.folder).filter(
        "piece = 0"
    ).count() == len(set(edge_case_rows))


def test_empty_tables_produce_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus.folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
