"""Storage for intermediate results in the cluster's shared checkpoint folder.

A saved table survives executor loss, truncates lineage, and gives Catalyst actual file sizes
instead of estimates that grow with every join in a loop.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopweave.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_scope")


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        configured_dir is None or urlparse(configured_dir).path in current_dir
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="hopweave-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new folder for intermediate data in the shared scratch space, named after ``purpose``."""
    return _register_in_scope(OwnedFolder.new(spark, scratch_root(spark), purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate data created in a ``with`` block on exit. Write any results inside the block."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _register_in_scope(folder: OwnedFolder) -> OwnedFolder:
    _scoped_folders.get([]).append(folder)
    return folder


@dataclass(frozen=True)
class Saved:
    """A scratch table or checkpoint, with the metrics observed while it was written."""

    frame: DataFrame
    metrics: dict[str, Any]
    folder: OwnedFolder

    @property
    def rows(self) -> int:
        """The number of rows."""
        return self.metrics["rows"]

    def discard(self) -> None:
        """Delete the files. Call this only once nothing reads them any more."""
        self.folder.remove()


def save(frame: DataFrame, **metrics: Column) -> Saved:
    """Write ``frame`` as a scratch Parquet table, computing ``metrics`` in the same pass."""
    spark = frame.sparkSession
    folder = scratch_folder(spark, "table")
    observed, observation = _observe(frame, metrics)
    observed.write.parquet(folder.path, compression="zstd")
    return Saved(
        spark.read.schema(frame.schema).parquet(folder.path), observation.get, folder
    )


def compute_and_save(compute: Callable[..., DataFrame], *args: Any) -> Saved:
    """Save the result of ``compute(*args)`` and delete the intermediate data it created."""
    with scratch_scope():
        result = save(compute(*args))
        _scoped_folders.get().remove(result.folder)
    _register_in_scope(result.folder)
    return result


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once so that several downstream steps can reuse it."""
    return save(frame).frame


@contextmanager
def joins_saved(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield ``frame``, backed by a scratch table for the duration of the block if its plan contains a join.

    Loops are planned without adaptive execution, so their input must be joined first, while hot keys can be split.
    """
    if not re.search(
        r"^[ :+-]*Join ",
        frame._jdf.queryExecution().analyzed().toString(),
        re.MULTILINE,
    ):
        yield frame
        return
    saved = save(frame)
    try:
        yield saved.frame
    finally:
        saved.discard()


def checkpoint(
    frame: DataFrame, sorted_by: Sequence[str] = (), **metrics: Column
) -> Saved:
    """Like ``save``, but write a reliable checkpoint, which preserves partitioning and sort order."""
    scratch_root(frame.sparkSession)
    observed, observation = _observe(
        frame.sortWithinPartitions(*sorted_by) if sorted_by else frame, metrics
    )
    # Renaming gives the columns new expression IDs; the analyzer cannot always join checkpoints that share IDs.
    # The names must differ: Spark drops an alias to the same name, and the checkpoint then loses its partitioning.
    checkpointed = observed.toDF(
        *(f"_saved_{name}" for name in frame.columns)
    ).checkpoint()
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return Saved(
        checkpointed.toDF(*frame.columns),
        observation.get,
        _register_in_scope(OwnedFolder(frame.sparkSession, path)),
    )


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _observe(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        frame.observe(observation, F.expr("count(1) AS rows"), *metric_cols),
        observation,
    )
