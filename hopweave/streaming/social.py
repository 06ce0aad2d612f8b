"""Streaming jobs that process new social edges ``(src, dst, created_at)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_period_index,
    utc_day,
)
from hopweave.operators.components import extend_components
from hopweave.plans.joins import lookup
from hopweave.plans.ordering import top_per_group
from hopweave.sources.partitioned import PartitionedTable
from hopweave.sources.store import AppendTable, VersionedTable
from hopweave.streaming.job import (
    DAYS_PER_PARTITION,
    StreamJob,
    deduplicate_stream,
    merge_batch,
    sum_by_keys,
    week_of,
)


class DailyFollows(StreamJob):
    """Maintains the top ``k`` accounts by distinct new followers per UTC day, re-ranking as late data arrives."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self._k = k
        week = week_of("follow_date")
        self.gains = PartitionedTable(
            spark, f"{folder}/follower_gains", week, sum_by_keys("follow_date", "id")
        )
        self.leaders = PartitionedTable(spark, f"{folder}/daily_leaders", week)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(
                utc_day("created_at").alias("follow_date"), F.expr("dst AS id"), "src"
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.gains.append(
            batch.groupBy("follow_date", "id").agg(F.expr("count(1) AS followers")),
            batch_id,
        )
        partitions = self.gains.partitions_of(batch)
        top_accounts = top_per_group(
            self.gains.read(partitions),
            ["follow_date"],
            [F.desc("followers"), "id"],
            self._k,
        )
        self.leaders.replace(top_accounts, partitions, batch_id)

    def result(self) -> DataFrame:
        """Return the daily rankings as ``(follow_date, position, id, followers)``."""
        return self.leaders.read().select("follow_date", "position", "id", "followers")


class FollowBacks(StreamJob):
    """Finds pairs of reciprocal follows created within ``hours`` of each other, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168):
        super().__init__(spark, folder)
        self._limit = hours * MICROS_PER_HOUR
        periods_per_partition = max(
            1, DAYS_PER_PARTITION * MICROS_PER_DAY // max(self._limit, 1)
        )
        self.follows = PartitionedTable(
            spark, f"{folder}/follows", F.expr(f"period div {periods_per_partition}")
        )
        self.matches = AppendTable(spark, f"{folder}/follow_backs")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("src", "dst", "created_at").filter("src <> dst")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Add the period to the join key so that a high-volume pair only joins follows that are close in time.
        follows = batch.withColumn(
            "period", epoch_period_index("created_at", max(self._limit, 1))
        )
        self.follows.append(
            follows.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

        probes = follows.withColumn(
            "period", F.expr("explode(sequence(period - 1, period + 1))")
        )
        candidates = self.follows.read(self.follows.partitions_of(probes))
        reversed_df = candidates.selectExpr(
            "dst AS src",
            "src AS dst",
            "period",
            "created_at AS opposite_at",
            "batch_id",
        )
        src_is_starter = (
            "created_at < opposite_at OR (created_at = opposite_at AND src < dst)"
        )
        matches = (
            lookup(probes, reversed_df, ["src", "dst", "period"])
            .filter(
                f"abs(unix_micros(created_at) - unix_micros(opposite_at)) <= {self._limit}"
            )
            # Reciprocal follows in the same batch match in both directions, so keep only one.
            .filter(f"batch_id < {batch_id} OR src < dst")
            .selectExpr(
                f"if({src_is_starter}, src, dst) AS starter",
                f"if({src_is_starter}, dst, src) AS responder",
                "least(created_at, opposite_at) AS followed_at",
                "greatest(created_at, opposite_at) AS answered_at",
            )
        )
        self.matches.append(matches, batch_id)

    def result(self) -> DataFrame:
        """Return ``(starter, responder, followed_at, answered_at)``. If times tie, the smaller id is the starter."""
        return self.matches.read()


class LiveComponents(StreamJob):
    """Incrementally maintains connected components as new edges arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.members = VersionedTable(spark, f"{folder}/members")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            self.members, batch_id, lambda state: extend_components(state, batch)
        )

    def result(self) -> DataFrame:
        """Return ``(id, component_id, component_size)`` for every vertex with at least one neighbour."""
        members = self.members.read()
        component_sizes = members.groupBy("component_id").agg(
            F.expr("count(1) AS component_size")
        )
        return lookup(members, component_sizes, "component_id")
