"""Row numbering and top-k selection that never send a whole table, or a whole group, to one task."""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.plans.joins import lookup
from hopweave.plans.scratch import save

Order = Sequence[str | Column]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, which must not have ties.

    The rows are range-partitioned, sorted and numbered within each partition. Only per-partition
    statistics are collected, to compute the offsets that turn local row numbers into global positions.
    """
    index_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    ]
    sorted_table = save(
        df.orderBy(*order_by).selectExpr("*", *index_exprs), last_range=F.max("_range")
    )
    if sorted_table.metrics["last_range"]:
        partition_stats = sorted(
            sorted_table.frame.groupBy("_range")
            .agg(F.count("*"), F.min("_serial"))
            .collect()
        )
    else:
        partition_stats = [(0, sorted_table.rows, 0)]
    offsets = [0] * (partition_stats[-1][0] + 1)
    for partition_id, row_count, min_serial in partition_stats:
        offsets[partition_id] = start - min_serial
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_table.frame.select(
        *df.columns, F.expr(f"_serial + {offset_expr}").alias(output_col)
    )


def number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1 by ``order_by``. A large group spans several tasks."""
    numbered = number_rows(df, [*group_by, *order_by], "_overall")
    group_starts = numbered.groupBy(*group_by).agg(F.expr("min(_overall) AS _first"))
    return lookup(numbered, group_starts, group_by).select(
        *df.columns, F.expr("_overall - _first + 1").alias(output_col)
    )


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``position``.

    Spark also applies a small window group limit before the shuffle, so each task sends at most
    ``k`` rows per group. When ``k`` is too large for that, the rows are numbered across tasks instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_within(df, group_by, order_by).filter(f"position <= {k}")
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return numbered.filter(f"position <= {k}").withColumn(
        "position", F.expr("bigint(position)")
    )


def distinct_pages(df: DataFrame, column: str, page_size: int) -> Iterator[list[Any]]:
    """Yield the distinct non-null values of ``column`` in ascending order, in pages of at most ``page_size``."""
    remaining = values = df.select(column).dropna().distinct()
    while page := [
        row[0] for row in remaining.orderBy(column).limit(page_size).collect()
    ]:
        yield page
        if len(page) < page_size:
            return
        remaining = values.filter(F.col(column) > page[-1])
