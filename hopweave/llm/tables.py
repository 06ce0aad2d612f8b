"""The corpus tables, read from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import require_columns

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with all its columns. Fails if a required column is missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], name)
    return table
