"""Partition sizing for iterative jobs, and salting for hubs that are too large for one partition."""

import math
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target message volume per task in a superstep, and the assumed size of a message of a few numbers.
BYTES_PER_PARTITION = 64_000_000
MESSAGE_BYTES = 128

# Salted keys are this many times smaller than a partition, so they balance out across the partitions they hash to.
SALTS_PER_SHARE = 4

# Number of vertex hash buckets per partition used for hub detection. Only affects the query plan.
BUCKETS_PER_SHARE = 16

# Per session and setting: the original value under the key None, followed by the value of each active override.
_overrides: dict[tuple[int, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SaltedPartitioner:
    """An even partitioning of ``edges`` by their ``endpoint`` column, assuming ``message_bytes`` per edge.

    A vertex with more than one partition's share of the edges is a hub, so there are fewer hubs than
    partitions. A hub's edges are spread over several salt values and its state is replicated to each. Every
    other vertex has only salt 0. The partition count is capped at ``spark.sql.shuffle.partitions``.
    ``counted`` is the edge count and the maximum degree, if they are already known.
    """

    def __init__(
        self,
        edges: DataFrame,
        endpoint: str,
        message_bytes: int = MESSAGE_BYTES,
        counted: tuple[int, int] | None = None,
    ):
        spark = edges.sparkSession
        bucket = F.pmod(
            F.xxhash64(endpoint), F.lit(BUCKETS_PER_SHARE * shuffle_partitions(spark))
        )
        bucket_sizes = {} if counted else dict(edges.groupBy(bucket).count().collect())
        edge_count, degree_bound = counted or (
            sum(bucket_sizes.values()),
            max(bucket_sizes.values(), default=0),
        )
        self.edge_count = edge_count
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(edge_count * message_bytes / BYTES_PER_PARTITION),
        )
        self.partitions = min(target_partitions, shuffle_partitions(spark))

        hub_threshold = math.ceil(edge_count / self.partitions)
        if not counted:
            # Only buckets above the threshold can contain a hub, so avoid shuffling the degrees of the others.
            edges = edges.filter(
                bucket.isin(
                    [
                        index
                        for index, size in bucket_sizes.items()
                        if size > hub_threshold
                    ]
                )
            )
        hubs = (
            edges.groupBy(endpoint).count().filter(f"count > {hub_threshold}").collect()
            if degree_bound > hub_threshold
            else []
        )
        self.hubs = {
            vertex: SALTS_PER_SHARE * 2 ** math.ceil(math.log2(degree / hub_threshold))
            for vertex, degree in hubs
        }

    @classmethod
    def at_both_ends(cls, edges: DataFrame) -> dict[str, Self]:
        """Build partitioners for ``src`` and ``dst``, counting out-degrees and in-degrees in one pass."""
        degrees = (
            edges.selectExpr("explode(map('src', src, 'dst', dst)) AS (side, id)")
            .groupBy("side", "id")
            .count()
        )
        stats_rows = (
            degrees.groupBy("side").agg(F.sum("count"), F.max("count")).collect()
        )
        stats = {
            endpoint: (edge_count, max_degree)
            for endpoint, edge_count, max_degree in stats_rows
        }
        return {
            endpoint: cls(edges, endpoint, counted=stats.get(endpoint, (0, 0)))
            for endpoint in ("src", "dst")
        }

    def pick(self, vertex_col: str, *hash_cols: str | Column) -> Column:
        """Return the salt for an edge whose endpoint is in ``vertex_col``, chosen by hashing ``hash_cols``."""
        return F.pmod(F.hash(*hash_cols), self._count(vertex_col))

    def each(self, vertex_col: str) -> Column:
        """Return a column that explodes to every salt value of the vertex in ``vertex_col``."""
        return F.explode(F.sequence(F.lit(0), self._count(vertex_col) - 1))

    def _count(self, vertex_col: str) -> Column:
        hubs_by_count = defaultdict(list)
        for hub, count in self.hubs.items():
            hubs_by_count[count].append(hub)
        return F.coalesce(
            *(
                F.when(F.col(vertex_col).isin(hubs), count)
                for count, hubs in hubs_by_count.items()
            ),
            F.lit(1),
        )


def fixed_partitioning(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Pin the partition count, so that each superstep's output is already partitioned for the next."""
    return session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Reuse one generated class across supersteps, and speed up optimisation of their long plans.
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.constraintPropagation.enabled": "false",
            # Shuffle files upstream of a checkpoint are never read again.
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    Blocks in different threads may overlap in any order: the most recent active one takes precedence, and the last
    to exit restores the session's original values.
    """
    block = object()
    try:
        with _overrides_lock:
            for name, value in settings.items():
                _overrides.setdefault(
                    (id(spark), name), {None: spark.conf.get(name, None)}
                )[block] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                _remove_override(spark, name, block)


def isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL settings and cached data. Changing its settings does not affect ``spark``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _remove_override(spark: SparkSession, name: str, block: object) -> None:
    values = _overrides.get((id(spark), name), {})
    if block not in values:
        return
    del values[block]
    current = next(reversed(values.values()))
    if current is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, current)
    if len(values) == 1:
        del _overrides[id(spark), name]
