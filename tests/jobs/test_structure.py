import math
from collections import Counter

import pytest

from hopweave.jobs import structure, structure_sql
from tests.support import brute
from tests.support.checks import (
    assert_matches_sql,
    assert_rows,
    read_notes,
    rows,
    read_versioned_table,
)


def test_degree_distribution(spark, data):
    assert_matches_sql(
        structure.degree_distribution(spark, data.folder),
        data,
        structure_sql.DEGREE_DISTRIBUTION,
    )


def test_collapse_parallel_edges(spark, data):
    collapsed_df = structure.collapse_parallel_edges(spark, data.folder)
    assert_matches_sql(collapsed_df, data, structure_sql.COLLAPSE_PARALLEL_EDGES)


@pytest.mark.also_on("sf0.001")
def test_connected_components(spark, data):
    expected = [
        (vertex, *component)
        for vertex, component in brute.components(data.values, data.edges).items()
    ]
    assert_rows(structure.connected_components(spark, data.folder), expected)


def test_minimum_spanning_forest(spark, data):
    assert_rows(
        structure.minimum_spanning_forest(spark, data.folder),
        brute.spanning_forest(data.edges),
    )


@pytest.mark.also_on("sf0.001", "empty")
def test_critical_links(spark, data):
    assert_rows(structure.critical_links(spark, data.folder), brute.bridges(data.edges))


@pytest.mark.also_on("sf0.001", "empty")
def test_partition_graph(spark, data, dataset_name, tmp_path):
    actual = rows(
        structure.partition_graph(spark, data.folder, output_dir=str(tmp_path))
    )
    vertex_shards = {vertex: shard for vertex, shard, _ in actual}
    cut_counts = Counter(
        src for src, dst, _ in data.edges if vertex_shards[src] != vertex_shards[dst]
    )
    assert sorted(actual) == [
        (vertex, vertex_shards[vertex], cut_counts[vertex])
        for vertex in sorted(data.values)
    ]

    sizes = Counter(vertex_shards.values())
    assert all(
        shard in range(8) and size <= math.ceil(11 * len(vertex_shards) / 80)
        for shard, size in sizes.items()
    )
    # Only the generated graph is known to have a partitioning with a small edge cut.
    if dataset_name.startswith("sf"):
        assert cut_counts.total() <= 0.4 * len(data.edges)

    assert_rows(
        read_versioned_table(spark, tmp_path / "vertices"), list(vertex_shards.items())
    )
    edges_df = read_versioned_table(spark, tmp_path / "edges").select(
        "src", "dst", "weight", "shard"
    )
    assert_rows(edges_df, [(*edge, vertex_shards[edge[0]]) for edge in data.edges])
    assert len(list(tmp_path.glob("vertices/*/shard=*"))) == len(sizes)
    assert read_notes(tmp_path) == [
        f"Shard sizes: {', '.join(str(sizes[shard]) for shard in range(8))}",
        f"Edges cut: {cut_counts.total()} of {len(data.edges)} ({cut_counts.total() / max(len(data.edges), 1):.1%})",
    ]
