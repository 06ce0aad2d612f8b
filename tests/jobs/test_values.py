import pytest

from hopweave.jobs import values, values_sql
from tests.support import brute
from tests.support.checks import (
    assert_matches_sql,
    assert_rows,
    read_notes,
    read_versioned_table,
)


@pytest.mark.parametrize(
    "job, query",
    [
        pytest.param(values.valued_graph, values_sql.VALUED_GRAPH, id="valued_graph"),
        pytest.param(
            values.dominating_edges, values_sql.DOMINATING_EDGES, id="dominating_edges"
        ),
        pytest.param(
            values.aggregate_messages,
            values_sql.AGGREGATE_MESSAGES,
            id="aggregate_messages",
        ),
        pytest.param(values.graph_max, values_sql.GRAPH_MAX, id="graph_max"),
    ],
)
@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_job_matches_reference_sql(spark, data, job, query):
    assert_matches_sql(job(spark, data.folder), data, query)


@pytest.mark.also_on("barren", "empty")
def test_update_vertices_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        assert_matches_sql(
            values.update_vertices(spark, data.folder, str(tmp_path)),
            data,
            values_sql.UPDATE_VERTICES,
        )
    assert_matches_sql(
        read_versioned_table(spark, tmp_path / "vertex_state"),
        data,
        values_sql.UPDATE_VERTICES,
    )


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_propagate_max(spark, data, tmp_path):
    assert_matches_sql(
        values.propagate_max(spark, data.folder, str(tmp_path)),
        data,
        values_sql.PROPAGATE_MAX,
    )
    non_null = [value for value in data.values.values() if value is not None]
    assert read_notes(tmp_path) == [
        (
            f"The largest value in the graph is {max(non_null)}"
            if non_null
            else "No vertex has a value"
        )
    ]


def test_max_value_origin(spark, data):
    max_by_vertex = brute.spread_max(data.values, data.edges)
    expected = [
        (vertex, *max_by_vertex.get(vertex, (None, None, None)))
        for vertex in data.values
    ]
    assert_rows(values.max_value_origin(spark, data.folder), expected)


@pytest.mark.also_on("barren", "empty")
def test_propagate(spark, data):
    state = dict(data.values)
    last_step = dict.fromkeys(data.values, 0)
    active_vertices = set(data.values)
    for superstep in range(1, 9):
        messages = {}
        for src, dst, _ in data.edges:
            if (
                src in active_vertices
                and None not in (state[src], state[dst])
                and state[src] - state[dst] >= 2
            ):
                messages[dst] = max(
                    messages.get(dst, 0), (state[src] - state[dst]) // 2
                )
        for vertex, message in messages.items():
            state[vertex] += message
            last_step[vertex] = superstep
        active_vertices = set(messages)
    assert_rows(
        values.propagate(spark, data.folder),
        [(vertex, state[vertex], last_step[vertex]) for vertex in state],
    )
