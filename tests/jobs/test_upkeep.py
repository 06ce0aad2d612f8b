import pytest

from hopweave.jobs import upkeep, upkeep_sql
from hopweave.operators import changes
from tests.support import brute
from tests.support.awkward import edge_case_tables
from tests.support.checks import (
    assert_close,
    assert_matches_sql,
    assert_rows,
    rows,
    read_versioned_table,
)
from tests.support.dataset import Dataset, non_negative_edges


def test_apply_edge_changes_is_idempotent(spark, data, tmp_path):
    rejected = [
        row for row in data.rows("edge_changes") if row[3] not in ("put", "delete")
    ]
    for _ in range(2):
        assert_matches_sql(
            upkeep.apply_edge_changes(spark, data.folder, str(tmp_path)),
            data,
            upkeep_sql.CHANGED_EDGES,
        )
        assert_rows(
            read_versioned_table(spark, tmp_path / "edges").drop("changed"),
            data.changed_edges,
        )
        assert_rows(read_versioned_table(spark, tmp_path / "quarantine"), rejected)


@pytest.mark.also_on("sf0.001")
def test_edge_history(spark, data, tmp_path):
    assert_matches_sql(
        upkeep.edge_history(spark, data.folder, str(tmp_path)),
        data,
        upkeep_sql.EDGE_HISTORY,
    )
    assert_matches_sql(
        read_versioned_table(spark, tmp_path / "history"), data, upkeep_sql.EDGE_HISTORY
    )


def test_refresh_shortest_costs_is_idempotent(spark, data, tmp_path):
    old_costs = brute.costs(data.roads, 1)
    new_costs = brute.costs(non_negative_edges(data.changed_edges), 1)
    changed_vertices = {vertex for vertex, _ in old_costs.items() ^ new_costs.items()}
    expected = [
        (vertex, old_costs.get(vertex), new_costs.get(vertex))
        for vertex in changed_vertices
    ]
    snapshots = []
    for _ in range(2):
        assert_rows(
            upkeep.refresh_shortest_costs(spark, data.folder, output_dir=str(tmp_path)),
            expected,
        )
        snapshots.append(
            sorted(rows(read_versioned_table(spark, tmp_path / "costs_from_1")))
        )
    assert snapshots[0] == snapshots[1]
    assert [row[:2] for row in snapshots[0]] == sorted(new_costs.items())


def test_refresh_pagerank(spark, data, tmp_path):
    old_ranks, new_ranks = (
        brute.pagerank(brute.ends(edges), [edge[:2] for edge in edges], iterations=150)
        for edges in (data.edges, data.changed_edges)
    )
    expected = [
        (vertex, old_ranks.get(vertex), new_ranks.get(vertex))
        for vertex in old_ranks | new_ranks
    ]
    assert_close(
        upkeep.refresh_pagerank(spark, data.folder, str(tmp_path)), expected, rel=0.001
    )
    assert_close(
        read_versioned_table(spark, tmp_path / "ranks").select("id", "pagerank"),
        new_ranks.items(),
        rel=0.001,
    )


def test_negative_cycle_check(spark, data):
    edges = [edge for edge in data.changed_edges if edge[2] is not None]
    assert_rows(
        upkeep.negative_cycle_check(spark, data.folder), brute.negative_cycles(edges)
    )


@pytest.mark.parametrize("order", [1, -1])
def test_change_logs_apply_in_any_order_and_after_failure(
    spark, awkward, tmp_path_factory, monkeypatch, order
):
    tables = edge_case_tables()
    output = tmp_path_factory.mktemp("edges")
    change_log = sorted(
        tables["edge_changes"], key=lambda change: (change[5], change[0])
    )[::order]
    first_batch, second_batch = (
        Dataset.write(tmp_path_factory.mktemp("log"), tables | {"edge_changes": batch})
        for batch in (
            change_log[: len(change_log) // 2],
            change_log[len(change_log) // 2 :],
        )
    )
    upkeep.apply_edge_changes(spark, first_batch.folder, str(output))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes, "apply_states", lambda edges, states: 1 / 0)
        upkeep.apply_edge_changes(spark, second_batch.folder, str(output))
    assert_matches_sql(
        read_versioned_table(spark, output / "edges"),
        first_batch,
        upkeep_sql.CHANGED_EDGES,
    )
    assert_matches_sql(
        upkeep.apply_edge_changes(spark, second_batch.folder, str(output)),
        awkward,
        upkeep_sql.CHANGED_EDGES,
    )
