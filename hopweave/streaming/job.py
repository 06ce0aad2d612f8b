"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopweave.plans.partitioning import isolated_session, session_settings
from hopweave.plans.scratch import save, scratch_scope
from hopweave.sources.store import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Tables keyed by id are hash-partitioned into this many buckets. Date-partitioned tables have one partition per week.
BUCKETS = 8
DAYS_PER_PARTITION = 7


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output tables under ``folder``.

    After a failure, Spark replays the unfinished batch with the same id. Table writes are idempotent by
    batch id, which gives exactly-once results. There are no watermarks, so late data is always processed
    and state is never evicted. State is therefore stored off-heap in RocksDB unless the session configures
    another state store provider.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._batch_session = isolated_session(spark)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with any state held in Spark's state store."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main table as of the last committed batch. Raises ``FileNotFoundError`` if there is none."""

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the query, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        spark = stream.sparkSession
        # A query copies its session's configuration at startup.
        with session_settings(
            spark,
            {
                STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, None)
                or ROCKSDB_PROVIDER
            },
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Save the batch so the streaming plan runs once. A separate session isolates config changes made by loops.
            path = save(batch).folder.path
            self.process(
                self._batch_session.read.schema(batch.schema).parquet(path), batch_id
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    Uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a row to one
    task. Each batch emits the groups it updated, and a group is new if no earlier batch updated it.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    groups = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return groups.filter("_new").drop("_new")


def merge_batch(
    table: VersionedTable,
    batch_id: int,
    merge_fn: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Replace ``table`` with ``merge_fn`` applied to its rows (None on first write). Skips committed batches."""
    if not table.has_reached(batch_id):
        table.write(
            merge_fn(table.read() if table.exists() else None), version=batch_id
        )


def bucket_of(*keys: str) -> Column:
    """Return the hash bucket expression for a table keyed by ``keys``."""
    return F.pmod(F.xxhash64(*keys), BUCKETS)


def week_of(date_col: str) -> Column:
    """Return the weekly partition expression for ``date_col``."""
    return F.floor(F.unix_date(date_col) / DAYS_PER_PARTITION)


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
