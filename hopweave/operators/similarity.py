"""Jaccard similarity between vertices, based on the targets of their outgoing edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.coding import EncodedGraph
from hopweave.plans.joins import block_join, lookup, meeting_points
from hopweave.plans.ordering import number_within
from hopweave.plans.scratch import materialize

# Tolerance that stops floating-point rounding from excluding a pair that meets a bound exactly.
_EPSILON = 1e-9


def similar_vertices(
    graph: Graph, threshold: float = 0.7, min_targets: int = 5
) -> DataFrame:
    """Return ``(id_a, id_b, similarity)`` for pairs whose target sets have a Jaccard index of at least ``threshold``.

    Only vertices with at least ``min_targets`` distinct targets are compared, and identical sets are
    deduplicated first. Candidates come from prefix filtering: two sets can only be similar if they share
    one of the rarest targets of each. Joining on those targets avoids hubs without missing any pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    encoded = EncodedGraph(
        Graph(
            graph.vertices.select("id"), graph.bare().edges.distinct(), graph.complete
        )
    )
    groups = materialize(_group_identical_target_sets(encoded.edges, min_targets))
    edges = materialize(
        lookup(encoded.edges, groups.filter("id = src").drop("id"), "src")
    )

    shared_targets = meeting_points(
        materialize(_candidate_pairs(edges, threshold - _EPSILON)),
        edges.selectExpr("src", "dst AS via"),
        edges.selectExpr("src AS dst", "dst AS via"),
    )
    similar_groups = (
        shared_targets.groupBy("src", "dst", "sizes")
        .agg(F.expr("count(1) / (sizes - count(1)) AS similarity"))
        .filter(F.col("similarity") >= threshold)
        .drop("sizes")
        .union(
            groups.filter("id <> src").selectExpr("src", "src AS dst", "1D").distinct()
        )
    )
    pairs = lookup(similar_groups, groups.selectExpr("src", "id AS one"), "src")
    pairs = block_join(
        pairs, groups.selectExpr("src AS dst", "id AS other"), "dst"
    ).filter("src <> dst OR one < other")
    ordered_pairs = pairs.selectExpr(
        "least(one, other) AS id_a", "greatest(one, other) AS id_b", "similarity"
    )
    return encoded.decode(ordered_pairs, "id_a", "id_b")


def _group_identical_target_sets(edges: DataFrame, min_targets: int) -> DataFrame:
    """Return ``(id, size, src)``, where ``src`` is the smallest id with the same 128-bit target set fingerprint."""
    fingerprint = {
        "size": "count(1)",
        "low": "bit_xor(xxhash64(dst))",
        "high": "bit_xor(xxhash64(xxhash64(dst)))",
    }
    sets = edges.groupBy(F.expr("src AS id")).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in fingerprint.items())
    )
    sets = sets.filter(f"size >= {min_targets}")
    representatives = sets.groupBy(*fingerprint).agg(F.expr("min(id) AS src"))
    return lookup(sets, representatives, list(fingerprint)).select("id", "size", "src")


def _candidate_pairs(edges: DataFrame, threshold: float) -> DataFrame:
    """Return ``(src, dst, sizes)`` for the pairs that pass prefix and positional filtering.

    Both sets must have enough targets, from their rarest shared one onwards, to reach ``threshold``.
    """
    frequencies = edges.groupBy("dst").agg(F.expr("count(1) AS frequency"))
    ranked = number_within(
        lookup(edges, frequencies, "dst"), ["src"], ["frequency", "dst"]
    ).filter("frequency > 1")
    ranked = ranked.selectExpr(
        "src", "dst AS via", "size", "size - position + 1 AS remaining"
    )
    probe_prefix = materialize(ranked.filter(f"remaining >= {threshold!r}D * size"))

    overlap_ratio = threshold / (1 + threshold)
    index_prefix = probe_prefix.filter(
        f"remaining >= {2 * overlap_ratio!r}D * size"
    ).toDF("dst", "via", "dst_size", "dst_remaining")
    return (
        block_join(probe_prefix, index_prefix, "via")
        .filter("dst_size < size OR (dst_size = size AND dst < src)")
        .filter(
            f"least(remaining, dst_remaining) >= {overlap_ratio!r}D * (size + dst_size)"
        )
        .selectExpr("src", "dst", "size + dst_size AS sizes")
        .distinct()
    )
