from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hopweave.plans.partitioning import fixed_partitioning, session_settings
from hopweave.plans.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    save,
    compute_and_save,
    scratch_root,
    scratch_scope,
)


class UnconfiguredSession:
    """Stub for a SparkSession and its SparkContext with no checkpoint directory configured."""

    def __init__(self, master):
        self.sparkContext = self
        self.conf = {}
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


@pytest.mark.parametrize("write", [save, checkpoint])
def test_rows_are_written_to_configured_checkpoint_dir(spark, write):
    saved = write(spark.range(10), total=F.sum("id"))
    assert (saved.rows, saved.metrics["total"], saved.frame.count()) == (10, 45, 10)
    assert Path(urlparse(saved.folder.path).path).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("write", [save, checkpoint])
def test_discard_deletes_only_its_own_files(spark, write):
    retained = write(spark.range(3))
    discarded = write(spark.range(4))
    discarded.discard()
    assert not Path(urlparse(discarded.folder.path).path).exists()
    assert retained.frame.count() == 3


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped = save(spark.range(3))
    with scratch_scope():
        scoped = [save(unscoped.frame), checkpoint(unscoped.frame)]
    assert not any(Path(urlparse(saved.folder.path).path).exists() for saved in scoped)
    assert unscoped.frame.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid:7077", "k8s://example.invalid"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(UnconfiguredSession(master))


def test_local_mode_creates_and_reuses_temp_dir():
    session = UnconfiguredSession("local[2]")
    assert Path(scratch_root(session)).is_dir()
    assert scratch_root(session) == scratch_root(session)


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_overlapping_contexts_restore_settings(spark):
    original_conf = spark.conf.getAll
    first = fixed_partitioning(spark, 2)
    second = fixed_partitioning(spark, 3)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_compute_and_save_deletes_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    result = compute_and_save(
        lambda size: save(spark.range(size)).frame.selectExpr("id + 1 AS id"), 2
    )
    assert sorted(row.id for row in result.frame.collect()) == [1, 2]
    assert len(set(checkpoint_dir.glob("*/*")) - existing_paths) == 1
