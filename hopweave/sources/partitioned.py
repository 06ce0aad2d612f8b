"""A partitioned table for incremental streaming writes, where each batch updates only the affected partitions."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopweave.plans.scratch import small_table
from hopweave.sources import files
from hopweave.sources.store import NumberedFolders

# Maps each partition id to its runs, oldest first. A run is (folder, number of batches compacted into it).
RunsByPartition = dict[int, list[tuple[str, int]]]


class PartitionedTable(NumberedFolders):
    """A table partitioned by ``partition_expr``, with each partition stored as a few LSM-style runs of files.

    Each batch writes one new run per affected partition, plus a manifest of all current runs. Other partitions are
    not read or rewritten. Compaction works like a binary counter: the new run is merged with the latest runs of equal
    or lower batch count, so both the number of runs per partition and the write amplification are logarithmic.

    ``combine`` reduces the rows for each key to one row, on both write and read. It must be associative, and rows
    with the same key must share a partition. Replayed batches are ignored, and batch ids must be increasing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self._partition = partition_expr.cast("long")
        self._combine = combine or (lambda df: df)
        self._written: dict[str, files.OwnedFolder] = {}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition ids of the rows in ``df``."""
        return {
            part_id for (part_id,) in df.select(self._partition).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Raises ``FileNotFoundError`` if no batch is committed."""
        schema, runs = self._manifest()
        if schema is None:
            raise FileNotFoundError(f"{self.path} holds no complete batch")
        selected_ids = runs if partitions is None else runs.keys() & partitions
        return self._combine(
            self._scan(
                [folder for part_id in selected_ids for folder, _ in runs[part_id]],
                schema,
            )
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` and compact runs in the affected partitions. ``df`` is evaluated twice."""
        if self.has_reached(batch_id):
            return
        (_, runs), to_compact, batch_counts = (
            self._manifest(),
            [],
            dict.fromkeys(self.partitions_of(df), 1),
        )
        for part_id in batch_counts:
            while runs.get(part_id) and runs[part_id][-1][1] <= batch_counts[part_id]:
                folder, count = runs[part_id].pop()
                to_compact.append(folder)
                batch_counts[part_id] += count
        self._commit(
            self._combine(df.unionByName(self._scan(to_compact, df.schema))),
            batch_counts,
            runs,
            batch_id,
        )

    def replace(
        self, df: DataFrame, partitions: Collection[int], batch_id: int
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which must contain at least one row for each of them."""
        if not self.has_reached(batch_id):
            other_runs = {
                part_id: runs
                for part_id, runs in self._manifest()[1].items()
                if part_id not in partitions
            }
            self._commit(df, dict.fromkeys(partitions, 1), other_runs, batch_id)

    def _manifest(self) -> tuple[StructType | None, RunsByPartition]:
        for _, folder in self._complete():
            manifest = json.loads(
                files.read_text(self.spark, f"{folder}/manifest.json")
            )
            return StructType.fromJson(manifest["schema"]), dict(manifest["runs"])
        return None, {}

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return small_table(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _commit(
        self,
        df: DataFrame,
        batch_counts: dict[int, int],
        runs: RunsByPartition,
        batch_id: int,
    ) -> None:
        """Write ``df`` as one new run per partition in ``batch_counts``, appended to the existing ``runs``."""
        previous_runs = self._manifest()[1]
        version_folder = self._new_folder(batch_id)
        version_name = version_folder.path.rpartition("/")[2]
        # Rebalance to limit the files per partition while still letting multiple tasks write a large partition.
        rebalanced = df.withColumn("_partition", self._partition).hint(
            "rebalance", "_partition"
        )
        rebalanced.write.partitionBy("_partition").parquet(
            f"{version_folder.path}/rows"
        )
        for part_id, count in batch_counts.items():
            folder = f"{version_name}/rows/_partition={part_id}"
            runs.setdefault(part_id, []).append((folder, count))
            self._written[folder] = files.OwnedFolder(
                self.spark, f"{self.path}/{folder}"
            )
        self._written[version_name] = version_folder
        manifest = {"schema": df.schema.jsonValue(), "runs": list(runs.items())}
        files.write_text(
            self.spark, f"{version_folder.path}/manifest.json", json.dumps(manifest)
        )
        files.write_text(self.spark, f"{version_folder.path}/_SUCCESS", "")

        # Delete unreferenced folders written by this instance. Retain the previous manifest's for in-flight readers.
        referenced = {
            folder
            for part_runs in (*previous_runs.values(), *runs.values())
            for folder, _ in part_runs
        }
        referenced |= {
            version_name,
            *(folder.partition("/")[0] for folder in referenced),
        }
        for folder in self._written.keys() - referenced:
            self._written.pop(folder).remove()
