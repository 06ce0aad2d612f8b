import heapq
import math
from collections import Counter, defaultdict

import pytest

from hopweave.errors import NegativeCycleError
from hopweave.jobs import routes, routes_sql
from tests.support import brute
from tests.support.checks import (
    assert_matches_sql,
    assert_rows,
    read_notes,
    rows,
    read_report_lines,
)
from tests.support.dataset import Dataset


@pytest.mark.parametrize(
    "job, query",
    [
        pytest.param(
            routes.label_vertices, routes_sql.LABEL_VERTICES, id="label_vertices"
        ),
        pytest.param(routes.seed_costs, routes_sql.SEED_COSTS, id="seed_costs"),
        pytest.param(routes.relax_edges, routes_sql.RELAX_EDGES, id="relax_edges"),
        pytest.param(
            routes.shortest_path_tree,
            routes_sql.SHORTEST_PATH_TREE,
            id="shortest_path_tree",
        ),
        pytest.param(
            routes.hop_limited_costs,
            routes_sql.HOP_LIMITED_COSTS,
            id="hop_limited_costs",
        ),
        pytest.param(routes.report_lines, routes_sql.REPORT_LINES, id="report_lines"),
    ],
)
@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_job_matches_reference_sql(spark, data, job, query):
    assert_matches_sql(job(spark, data.folder), data, query)


@pytest.mark.also_on("barren", "empty")
def test_order_by_vertex(spark, data):
    ordered_df = routes.order_by_vertex(spark, data.folder)
    assert_matches_sql(ordered_df, data, routes_sql.ORDER_BY_VERTEX)
    assert [row.id for row in ordered_df.collect()] == sorted(data.values)


def expected_report(data):
    return data.sql(f"SELECT line FROM ({routes_sql.REPORT_LINES}) ORDER BY id")[
        "line"
    ].to_pylist()


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_shortest_costs(spark, data, tmp_path):
    costs_df = routes.shortest_costs(spark, data.folder, output_dir=str(tmp_path))
    assert_matches_sql(costs_df, data, routes_sql.SHORTEST_COSTS)
    assert read_report_lines(spark, tmp_path / "report") == [
        line.split(" via [")[0] for line in expected_report(data)
    ]
    null_weight_count = sum(weight is None for _, _, weight in data.edges)
    assert (
        read_notes(tmp_path)[-1]
        == f"Edges skipped for lack of a weight: {null_weight_count}"
    )


@pytest.mark.also_on("sf0.001", "barren", "empty")
def test_shortest_paths(spark, data, tmp_path):
    paths_df = routes.shortest_paths(spark, data.folder, output_dir=str(tmp_path))
    assert_matches_sql(paths_df, data, routes_sql.SHORTEST_PATHS)
    assert read_report_lines(spark, tmp_path / "report") == expected_report(data)


def test_missing_source_is_reported_and_all_vertices_are_unreachable(
    spark, awkward, tmp_path
):
    paths_df = routes.shortest_paths(
        spark, awkward.folder, source=12345, output_dir=str(tmp_path)
    )
    assert rows(paths_df.select("cost", "path")) == [(None, None)] * len(awkward.values)
    assert (
        read_notes(tmp_path)[0]
        == "The source 12345 is not in the graph, so no vertex is reached"
    )


def test_reachable_negative_cycle_raises(spark, tmp_path):
    data = Dataset.write(
        tmp_path, {"weighted_edges": [(1, 2, 1), (2, 3, -2), (3, 2, 1)]}
    )
    with pytest.raises(NegativeCycleError):
        routes.shortest_costs(spark, data.folder)


def test_round_trip_costs(spark, data):
    outbound = brute.costs(data.roads, 1)
    inbound = brute.costs(brute.reverse_edges(data.roads), 1)
    round_trip = {
        vertex: outbound[vertex] + inbound[vertex]
        for vertex in outbound.keys() & inbound.keys()
    }
    expected = [
        (vertex, outbound.get(vertex), inbound.get(vertex), round_trip.get(vertex))
        for vertex in data.values
    ]
    assert_rows(routes.round_trip_costs(spark, data.folder), expected)


def test_bottleneck_routes(spark, data):
    adjacency = brute.outgoing_edges(data.roads)
    capacities = {}
    heap = [(-math.inf, 1)]
    while heap:
        negated_capacity, vertex = heapq.heappop(heap)
        if vertex not in capacities:
            capacities[vertex] = -negated_capacity
            for neighbour, weight in adjacency[vertex]:
                heapq.heappush(heap, (max(negated_capacity, -weight), neighbour))
    del capacities[1]
    assert_rows(routes.bottleneck_routes(spark, data.folder), capacities.items())


def test_alternative_costs(spark, data):
    adjacency = brute.outgoing_edges(data.roads)
    lowest_costs = defaultdict(list)
    heap = [(0, 1)]
    while heap:
        cost, vertex = heapq.heappop(heap)
        if len(lowest_costs[vertex]) < 3 and cost not in lowest_costs[vertex]:
            lowest_costs[vertex].append(cost)
            for neighbour, weight in adjacency[vertex]:
                heapq.heappush(heap, (cost + weight, neighbour))
    expected = [
        (vertex, *entry)
        for vertex, costs in lowest_costs.items()
        for entry in enumerate(costs, 1)
    ]
    assert_rows(routes.alternative_costs(spark, data.folder), expected)


def test_hub_outage_impact(spark, data):
    in_degrees = Counter(dst for _, dst, _ in data.edges if dst != 1)
    hub = min(
        in_degrees, key=lambda vertex: (-in_degrees[vertex], vertex), default=None
    )
    baseline_costs = brute.costs(data.roads, 1)
    outage_costs = brute.costs([edge for edge in data.roads if hub not in edge[:2]], 1)
    expected = [
        (vertex, cost, outage_costs.get(vertex))
        for vertex, cost in baseline_costs.items()
        if vertex != hub
    ]
    assert_rows(routes.hub_outage_impact(spark, data.folder), expected)


def test_trace_routes_follows_routing_table(spark, data):
    tree = {
        row["id"]: row
        for row in data.sql(routes_sql.SHORTEST_PATH_TREE).to_pylist()
        if row["cost"] is not None
    }

    def build_path(vertex):
        return (
            str(vertex)
            if tree[vertex]["pred"] is None
            else f"{build_path(tree[vertex]['pred'])}>{vertex}"
        )

    expected = [
        (vertex, 1, row["hops"], build_path(vertex)) for vertex, row in tree.items()
    ]
    assert_rows(routes.trace_routes(spark, data.folder), expected)
