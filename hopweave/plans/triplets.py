"""A pre-partitioned edge table for iterative jobs that join vertex state to both endpoints of every edge."""

from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.partitioning import SaltedPartitioner, fixed_partitioning
from hopweave.plans.scratch import joins_saved


class TripletView:
    """Caches edges partitioned by source, salting hub vertices at either endpoint. Use as a context manager."""

    def __init__(self, edges: DataFrame):
        self._held = ExitStack()
        edges = self._held.enter_context(
            joins_saved(edges.filter("src IS NOT NULL AND dst IS NOT NULL"))
        )
        self._lanes = SaltedPartitioner.at_both_ends(edges)
        self.partitions = self._lanes["src"].partitions
        # Include the input partition id in the salt so that duplicate edges are also spread across partitions.
        salt_inputs = ["src", "dst", F.spark_partition_id()]
        salt_cols = [
            p.pick(side, *salt_inputs).alias(f"{side}_lane")
            for side, p in self._lanes.items()
            if p.hubs
        ]
        df = edges.select(
            F.expr("src AS src_id"),
            F.expr("dst AS dst_id"),
            F.expr("struct(*) AS edge"),
            *salt_cols,
        )
        join_keys = self._keys("src")
        with fixed_partitioning(edges.sparkSession, self.partitions):
            self._table = (
                df.repartition(self.partitions, *join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._table.unpersist()
        self._held.close()

    def between(self, src_vertices: DataFrame, dst_vertices: DataFrame) -> DataFrame:
        """Join the edges to both vertex tables and return triplets with ``src``, ``edge`` and ``dst`` structs."""
        triplets = self._table
        for side, vertices in (("src", src_vertices), ("dst", dst_vertices)):
            vertex_structs = vertices.selectExpr(
                f"id AS {side}_id", f"struct(*) AS {side}"
            )
            if self._lanes[side].hubs:
                vertex_structs = vertex_structs.withColumn(
                    f"{side}_lane", self._lanes[side].each(f"{side}_id")
                )
            triplets = triplets.join(vertex_structs, self._keys(side))
        return triplets

    def _keys(self, side: str) -> list[str]:
        return (
            [f"{side}_id", f"{side}_lane"] if self._lanes[side].hubs else [f"{side}_id"]
        )
