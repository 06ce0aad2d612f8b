import pytest

from hopweave import cli
from hopweave.llm.jobs import JOBS
from tests.support.checks import rows, read_versioned_table


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("training_chats", "conversations", "conv_id"),
        ("file_licenses", "documents", "doc_id"),
    ],
)
def test_command_writes_result_for_every_key(
    spark, corpus, monkeypatch, tmp_path, job, table, key
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main([job, corpus.folder, f"--output-dir={tmp_path}"], JOBS)
    assert set(rows(read_versioned_table(spark, tmp_path / "result").select(key))) == {
        (row[key],) for row in corpus.records(table)
    }
