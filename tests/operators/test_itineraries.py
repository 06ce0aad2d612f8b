from hopweave.operators import itineraries
from hopweave.plans import scratch
from tests.support.checks import assert_rows


def test_pointer_jumping_excludes_vertices_outside_requested_routes(spark, monkeypatch):
    chain = [
        (0, vertex, 2 * vertex, vertex, vertex - 1 if vertex else None)
        for vertex in range(35)
    ]
    off_route_rows = [(0, leaf, 20, 9, 8) for leaf in range(100, 2100)]
    routing_df = scratch.small_table(
        spark,
        chain + off_route_rows,
        "depot_id long, id long, cost long, hops long, pred long",
    )
    request_rows = [(1, 0, 34), (2, 0, 3), (3, 0, 0), (4, 0, None), (5, 7, 8)]
    requests_df = scratch.small_table(
        spark, request_rows, "request_id long, src long, dst long"
    )
    row_counts = []

    def spy_save(df, **metrics):
        saved = scratch.save(df, **metrics)
        row_counts.append(saved.rows)
        return saved

    monkeypatch.setattr(itineraries, "save", spy_save)
    expected = [
        (request_id, vertex + 1, vertex, 2 * vertex)
        for request_id, _, dst in request_rows[:3]
        for vertex in range(dst + 1)
    ]
    assert_rows(itineraries.build_itineraries(routing_df, requests_df), expected)
    assert max(row_counts) <= len(chain)
