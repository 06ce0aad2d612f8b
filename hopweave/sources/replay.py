"""Replay a stored table, unchanged, as file or streaming input to a job, for example in a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopweave.plans.scratch import scratch_folder
from hopweave.sources import files
from hopweave.sources.store import VersionedTable

REPLAY_BATCHES = 3

BYTE_ORDER_MARK = "\ufeff"

# Size of the id range that ``monotonically_increasing_id`` reserves for each partition.
_ROWS_PER_PARTITION = 1 << 33


def export_lines(lines: DataFrame) -> str:
    """Write ``lines`` as UTF-8 text files to a scratch folder and return its path."""
    folder = scratch_folder(lines.sparkSession, "lines").path
    _preserve_leading_bom(lines, _ROWS_PER_PARTITION).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    return folder


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def replay(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stage ``df`` under ``folder``, unless already staged, and stream it in roughly ``num_batches`` batches."""
    spark = df.sparkSession
    staging_table = VersionedTable(spark, folder, file_format)
    if not staging_table.exists():
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        output_df = (
            _preserve_leading_bom(df, rows_per_file) if file_format == "text" else df
        )
        staging_table.write(output_df, maxRecordsPerFile=rows_per_file)
    part_files = [
        name
        for name in files.child_names(spark, staging_table.folder())
        if name.startswith("part-")
    ]
    return stream_folder(
        spark,
        staging_table.folder(),
        df.schema,
        file_format,
        max(1, len(part_files) // num_batches),
    )


def _preserve_leading_bom(lines: DataFrame, rows_per_file: int) -> DataFrame:
    """Prepend an extra BOM if a file's first line starts with one, since the reader strips one leading BOM."""
    line = F.col(lines.columns[0])
    is_first_line = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION % rows_per_file == 0
    )
    bom_prefix = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    return lines.select(F.concat(bom_prefix, line).alias(lines.columns[0]))
