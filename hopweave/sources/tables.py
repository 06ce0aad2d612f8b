"""Job input tables, read with explicit schemas from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import require_columns

SCHEMAS = {
    # Weighted network
    "valued_vertices": "id bigint, value int",
    "weighted_edges": "src bigint, dst bigint, weight int",
    "vertex_labels": "id bigint, label string",
    "vertex_messages": "id bigint, msg int, sent_at timestamp",
    "edge_changes": "change_id bigint, src bigint, dst bigint, op string, weight int, changed_at timestamp",
    "depots": "id bigint, budget int",
    "route_requests": "request_id bigint, src bigint, dst bigint, requested_at timestamp",
    # Link graph
    "article_lines": "line string",
    "link_lines": "line string",
    "article_topics": "id string, topic string, held_out boolean",
    # Social graph
    "people": "id string, name string, age int",
    "social_edges": "src string, dst string, relationship string, created_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Fails if the path or a column is missing, rather than letting Spark null-fill columns."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, name)
    return df
