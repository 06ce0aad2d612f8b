from collections import defaultdict

import pytest

from hopweave.jobs import streams, streams_sql
from hopweave.sources.store import AppendTable
from tests.support import brute
from tests.support.checks import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "job, query",
    [
        pytest.param(
            streams.stream_edge_state, streams_sql.EDGE_STATES, id="stream_edge_state"
        ),
        pytest.param(
            streams.stream_propagate_max,
            streams_sql.OFFERED_MAXIMUM,
            id="stream_propagate_max",
        ),
        pytest.param(
            streams.stream_daily_follows,
            streams_sql.DAILY_FOLLOWS,
            id="stream_daily_follows",
        ),
        pytest.param(
            streams.stream_follow_backs,
            streams_sql.FOLLOW_BACKS,
            id="stream_follow_backs",
        ),
    ],
)
def test_job_matches_reference_sql(spark, data, job, query):
    assert_matches_sql(job(spark, data.folder), data, query)


def test_stream_link_ingest_processes_each_file_exactly_once(spark, data, tmp_path):
    for _ in range(2):
        counts_df = streams.stream_link_ingest(
            spark, data.folder, output_dir=str(tmp_path)
        )
    assert_matches_sql(counts_df, data, streams_sql.LINK_COUNTS)
    edges = AppendTable(spark, str(tmp_path / "edges"))
    assert edges.latest_version() >= (2 if data.links else 0)
    assert_rows(edges.read(), [(*link, "References") for link in data.links])
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"))
    assert quarantine.read().count() == len(data.rows("link_lines")) - len(data.links)


def test_stream_friend_components(spark, data):
    components = brute.components(brute.ends(data.friendships), data.friendships)
    expected = [(person, *component) for person, component in components.items()]
    assert_rows(streams.stream_friend_components(spark, data.folder), expected)


def test_stream_route_quotes(spark, data, tmp_path):
    depot_costs = {depot: brute.costs(data.roads, depot) for depot in data.depots}
    quotes, daily_costs = {}, defaultdict(list)
    for request_id, src, dst, ts in set(data.rows("route_requests")):
        if src in depot_costs:
            quotes[request_id] = depot_costs[src].get(dst)
            daily_costs[ts.date(), src].append(quotes[request_id])
    expected = [
        (*key, len(costs), len(costs) - costs.count(None), sum(filter(None, costs)))
        for key, costs in daily_costs.items()
    ]
    assert_rows(
        streams.stream_route_quotes(spark, data.folder, str(tmp_path)), expected
    )
    assert_rows(
        AppendTable(spark, str(tmp_path / "quotes"))
        .read()
        .select("request_id", "cost"),
        quotes.items(),
    )
