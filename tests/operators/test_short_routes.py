from hopweave.operators import requests
from hopweave.plans.joins import meeting_points
from hopweave.plans.scratch import small_table
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table


def test_partial_routes_to_destinations_of_other_requests_are_pruned(
    spark, monkeypatch
):
    route_ids = range(50)
    edges = [
        edge for i in route_ids for edge in ((i, 100 + i, 1), (200 + i, 300 + i, 1))
    ]
    edges += [(100 + i, 200 + j, i + j) for i in route_ids for j in route_ids]
    route_requests = small_table(
        spark,
        [(i, i, 300 + i) for i in route_ids],
        "request_id long, src long, dst long",
    )
    join_input_counts = []

    def spy_meeting_points(pairs, left, right):
        join_input_counts.append(left.count() + right.count())
        return meeting_points(pairs, left, right)

    monkeypatch.setattr(requests, "meeting_points", spy_meeting_points)
    actual = requests.price_short_routes(edge_table(spark, edges), route_requests)
    assert_rows(actual, [(i, 2 * i + 2, 3) for i in route_ids])
    assert join_input_counts[0] < 500
