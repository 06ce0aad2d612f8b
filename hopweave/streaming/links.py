"""Streaming ingestion for the link graph."""

from pyspark.sql import DataFrame

from hopweave.operators.degrees import edge_degrees
from hopweave.plans.scratch import materialize
from hopweave.sources.partitioned import PartitionedTable
from hopweave.sources.store import AppendTable
from hopweave.sources.validation import check_edge_lines, loaded_edges, rejected_lines
from hopweave.streaming.job import StreamJob, bucket_of, sum_by_keys


class LinkIngest(StreamJob):
    """Ingests edge lines, appending links between ``vertices`` to an edge table and quarantining all other lines."""

    def __init__(self, vertices: DataFrame, folder: str):
        super().__init__(vertices.sparkSession, folder)
        self._vertices = materialize(vertices.select("id"))
        self.edges = AppendTable(self.spark, f"{folder}/edges")
        self.quarantine = AppendTable(self.spark, f"{folder}/quarantine")
        self.degrees = PartitionedTable(
            self.spark, f"{folder}/degrees", bucket_of("id"), sum_by_keys("id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.toDF("line")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated_lines = materialize(check_edge_lines(batch, self._vertices))
        valid_edges = loaded_edges(validated_lines)
        self.edges.append(valid_edges, batch_id)
        self.quarantine.append(rejected_lines(validated_lines), batch_id)
        self.degrees.append(edge_degrees(valid_edges), batch_id)

    def result(self) -> DataFrame:
        """Return ``(id, in_degree, out_degree)`` for every endpoint of a loaded link."""
        return self.degrees.read()
