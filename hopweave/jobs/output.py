"""Output handling for job tables and reports."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hopweave.plans.scratch import scratch_root
from hopweave.sources import files
from hopweave.sources.store import VersionedTable

log = logging.getLogger("hopweave")


class JobOutput:
    """A job's output directory: ``output_dir`` if given, otherwise a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, job_name: str, output_dir: str | None):
        self._spark = spark
        self._job = job_name
        self.folder = (
            output_dir
            or files.OwnedFolder.new(spark, scratch_root(spark), job_name).path
        )
        log.info("%s: writing to %s", job_name, self.folder)

    def table(self, name: str) -> VersionedTable:
        """Return the versioned Parquet table ``name`` in the output directory."""
        return VersionedTable(self._spark, f"{self.folder}/{name}")

    def write_lines(self, name: str, lines: DataFrame, sort_col: str) -> None:
        """Write the ``line`` column as UTF-8 text files, globally sorted by ``sort_col`` when read in filename order."""
        VersionedTable(self._spark, f"{self.folder}/{name}", "text").write(
            lines.orderBy(sort_col).select("line")
        )

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Log one report line and write it to a file under ``notes``."""
        log.log(level, "%s: %s", self._job, message)
        filename = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.txt"
        files.write_text(self._spark, f"{self.folder}/notes/{filename}", f"{message}\n")
