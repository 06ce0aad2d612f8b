"""Output tables with atomic writes that are safe to retry.

Every write goes to a new version folder, ``v0000000007-<random>``, and is committed once Spark writes
its ``_SUCCESS`` marker. Nothing is overwritten or renamed, so an interrupted job leaves the table
unchanged, even on object stores. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hopweave.sources import files

_VERSION_FOLDER = re.compile(r"v(\d{10})-[0-9a-f]+")


class NumberedFolders:
    """Base class for tables that store each write in a numbered version folder under ``path``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self._format = file_format

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((version for version, _ in self._complete()), None)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def _complete(self) -> Iterator[tuple[int, str]]:
        """Yield ``(version, folder)`` for each committed version, newest first."""
        for name in reversed(files.child_names(self.spark, self.path)):
            match = _VERSION_FOLDER.fullmatch(name)
            if match and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                yield int(match[1]), f"{self.path}/{name}"

    def _new_folder(self, version: int) -> files.OwnedFolder:
        return files.OwnedFolder.new(self.spark, self.path, f"v{version:010d}")

    def _write(self, df: DataFrame, version: int, **options: Any) -> files.OwnedFolder:
        folder = self._new_folder(version)
        writer = df.write.format(self._format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder.path, **options)
        return folder


class VersionedTable(NumberedFolders):
    """A table where each write is a full snapshot. Readers see the latest committed version.

    An instance retains the last ``KEPT_VERSIONS`` versions that it wrote. Versions written by other runs
    are never deleted.
    """

    KEPT_VERSIONS = 2

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, file_format)
        self._written: list[files.OwnedFolder] = []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_version() is not None

    def folder(self, version: int | None = None) -> str:
        """Return the data folder for ``version`` (the latest by default)."""
        for committed_version, folder in self._complete():
            if version in (None, committed_version):
                return folder
        raise FileNotFoundError(
            f"{self.path} holds no complete version {'' if version is None else version}".strip()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (the latest by default)."""
        return self.spark.read.format(self._format).load(self.folder(version))

    def write(
        self, df: DataFrame, version: int | None = None, **options: Any
    ) -> DataFrame:
        """Write ``df`` as ``version`` (the next by default) and read it back. ``df`` may read from this table."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        if version is not None and version < next_version:
            raise ValueError(
                f"{self.path} is already at version {latest}, so it cannot take version {version}"
            )
        folder = self._write(
            df, next_version if version is None else version, **options
        )
        self._written.append(folder)
        if len(self._written) > self.KEPT_VERSIONS:
            self._written.pop(0).remove()
        return self.spark.read.format(self._format).schema(df.schema).load(folder.path)


class AppendTable(NumberedFolders):
    """An append-only table with idempotent batch writes. Replayed batches are ignored."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` unless the batch is already committed. Batch ids must be increasing."""
        if not self.has_reached(batch_id):
            self._write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        folders = [folder for _, folder in self._complete()]
        if not folders:
            raise FileNotFoundError(f"{self.path} holds no complete batch")
        return self.spark.read.format(self._format).load(folders)
