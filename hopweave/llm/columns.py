"""DataFrame and column helpers shared by the corpus operators."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopweave.plans.scratch import Saved

# About 30 MB for rows with a few numeric columns.
BROADCAST_ROWS = 1_000_000


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as top-level columns, replacing any columns of the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Catalyst would recompute it at every use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute ``[0, v0, v0 + v1, ...]`` for an integer array in log2(n) passes, doubling the stride on each pass."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    padded = F.concat(F.array(F.lit(0)), values).cast("array<bigint>")
    return let(
        padded,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, add_shifted
        ),
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a large nested literal. It is sent to Spark as one JSON string, which the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of configuration rows, such as rules or templates, embedded as a literal in the query plan."""
    field_names = StructType.fromDDL(schema).names
    row_array = nested_literal(
        [dict(zip(field_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(row_array))


def broadcast_if_small(table: Saved) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if it has at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return F.broadcast(table.frame) if table.rows <= BROADCAST_ROWS else table.frame
