"""Skew-safe joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.plans.partitioning import shuffle_partitions
from hopweave.plans.scratch import materialize

ROWS_PER_BLOCK = 200


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df`` using the join keys ``on``.

    Spark broadcasts ``lookup_df`` if its size is under the session's threshold. Otherwise adaptive
    execution splits the partition of a hot key into several tasks. It only does so when both inputs
    come directly from a shuffle and no later step relies on the join's partitioning, which is not true of
    a plain join next to a ``groupBy`` on the same key. A null-safe comparison hashes differently from
    a ``groupBy``, so this join always gets its own shuffles. Null keys still never match.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    non_null_df = lookup_df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(non_null_df, condition, how).drop(*key_aliases.values())


def lookup_ends(edges: DataFrame, vertices: DataFrame, how: str = "inner") -> DataFrame:
    """Add each column ``x`` of ``vertices`` to ``edges`` as ``src_x`` and ``dst_x``."""
    attributes = [name for name in vertices.columns if name != "id"]
    for endpoint in ("src", "dst"):
        renames = {"id": endpoint} | {name: f"{endpoint}_{name}" for name in attributes}
        edges = lookup(edges, vertices.withColumnsRenamed(renames), endpoint, how)
    return edges


def upsert_columns(
    df: DataFrame, updates: DataFrame, key: str = "id", how: str = "left"
) -> DataFrame:
    """Join two tables that are unique on ``key``. Columns in ``updates`` replace those of the same name in ``df``."""
    return df.drop(*(name for name in updates.columns if name != key)).join(
        updates, key, how
    )


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two tables that may both be skewed on the same ``key`` value.

    Adaptive execution detects skew by input size, so it would leave all output pairs of such a key to one
    task. Instead, the key's ``right`` rows are salted into small blocks and its ``left`` rows are replicated to each.
    """
    block_counts = right.groupBy(key).agg(
        F.expr(f"ceil(count(1) / {ROWS_PER_BLOCK}) AS _blocks")
    )
    salted = lookup(right, block_counts, key).withColumn(
        "_block", F.pmod(F.xxhash64(*right.columns), "_blocks")
    )
    replicated = lookup(left, block_counts, key).withColumn(
        "_block", F.expr("explode(sequence(0, _blocks - 1))")
    )
    replicated = replicated.repartition(
        shuffle_partitions(left.sparkSession), key, "_block"
    )
    return replicated.join(salted.hint("merge"), [key, "_block"]).drop(
        "_block", "_blocks"
    )


def meeting_points(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """For each pair ``(src, dst)``, return the ``via`` values in both ``left(src, via)`` and ``right(dst, via)``.

    Each pair expands the shorter of its two adjacency lists and probes the longer, so a hub's list is not
    replicated for every pair that contains it. All three inputs keep their other columns. ``left`` and
    ``right`` are scanned several times and should be cheap to read.
    """
    with_sizes = lookup(
        pairs, left.groupBy("src").agg(F.expr("count(1) AS _left_size")), "src"
    )
    with_sizes = lookup(
        with_sizes, right.groupBy("dst").agg(F.expr("count(1) AS _right_size")), "dst"
    )
    with_sizes = materialize(with_sizes)
    from_left = lookup(
        lookup(with_sizes.filter("_left_size <= _right_size"), left, "src"),
        right,
        ["dst", "via"],
    )
    from_right = lookup(
        lookup(with_sizes.filter("_left_size > _right_size"), right, "dst"),
        left,
        ["src", "via"],
    )
    return from_left.unionByName(from_right).drop("_left_size", "_right_size")
