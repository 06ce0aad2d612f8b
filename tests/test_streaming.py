"""Tests for streaming jobs, using one file per micro-batch with an injected failure and a restart."""

import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopweave.plans import supersteps
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.scratch import small_table
from hopweave.sources.partitioned import PartitionedTable
from hopweave.sources.replay import stream_folder
from hopweave.sources.tables import SCHEMAS
from hopweave.streaming.links import LinkIngest
from hopweave.streaming.network import EdgeState, RouteQuotes, SpreadMaximum
from hopweave.streaming.social import DailyFollows, FollowBacks, LiveComponents
from tests.support.checks import assert_rows
from tests.support.graphs import edge_table

FOLLOW_SCHEMA = "src string, dst string, created_at timestamp"


def day(day_of_month):
    return datetime(2024, 3, day_of_month, tzinfo=UTC)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job that fails after writing its first batch, restart it, and check its result at both points."""

    def run_with_restart(
        make_job,
        schema,
        first_batch,
        expected_after_first,
        second_batch,
        expected_after_second,
    ):
        landing_dir = tmp_path / "landing"
        job_dir = str(tmp_path / "job")
        landing_dir.mkdir()
        for index, batch in enumerate([first_batch, second_batch]):
            path = landing_dir / f"{index}.parquet"
            pq.write_table(small_table(spark, batch, schema).toArrow(), path)
            os.utime(path, (path.stat().st_atime, path.stat().st_mtime + index))
        stream = stream_folder(spark, str(landing_dir), schema, files_per_batch=1)

        failing_job = make_job(job_dir)
        original_process = failing_job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        failing_job.process = process_then_fail
        with pytest.raises(
            StreamingQueryException, match="stopped before the batch was committed"
        ):
            failing_job.catch_up(stream)
        assert_rows(failing_job.result(), expected_after_first)

        restarted_job = make_job(job_dir)
        assert_rows(restarted_job.catch_up(stream), expected_after_second)
        return restarted_job

    return run_with_restart


@pytest.fixture
def loops_leave_the_session_alone(spark, monkeypatch):
    aqe_settings = []
    original_checkpoint = supersteps.checkpoint

    def checkpoint_spy(*args, **metrics):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_checkpoint(*args, **metrics)

    monkeypatch.setattr(supersteps, "checkpoint", checkpoint_spy)
    yield
    assert set(aqe_settings) == {"true"}


def test_duplicate_lines_are_ingested_as_separate_links(spark, interrupted):
    articles = small_table(spark, [("a",), ("b",), ("c",)], "id string")
    job = interrupted(
        lambda job_dir: LinkIngest(articles, job_dir),
        "line string",
        first_batch=[("a\tb",), ("tabless",)],
        expected_after_first=[("a", 0, 1), ("b", 1, 0)],
        second_batch=[("a\tb",), ("b\tb",), ("a\tz",), ("z\tz",)],
        expected_after_second=[("a", 0, 2), ("b", 3, 1)],
    )
    assert_rows(
        job.edges.read().drop("relationship"), [("a", "b"), ("a", "b"), ("b", "b")]
    )
    assert_rows(
        job.quarantine.read(),
        [("tabless", "malformed"), ("a\tz", "unknown_dst"), ("z\tz", "unknown_src")],
    )


def test_late_put_does_not_restore_deleted_edge(spark, interrupted):
    interrupted(
        lambda job_dir: EdgeState(spark, job_dir),
        SCHEMAS["edge_changes"],
        first_batch=[(1, 1, 2, "delete", 4, day(5)), (2, 3, 4, "put", 7, day(5))],
        expected_after_first=[
            (1, 2, False, None, 1, day(5)),
            (3, 4, True, 7, 2, day(5)),
        ],
        second_batch=[
            (3, 1, 2, "put", 9, day(4)),
            (4, 3, 4, "put", None, day(5)),
            (5, 3, 4, "touch", 1, day(6)),
        ],
        expected_after_second=[
            (1, 2, False, None, 1, day(5)),
            (3, 4, True, None, 4, day(5)),
        ],
    )


@pytest.mark.usefixtures("loops_leave_the_session_alone")
def test_max_propagation_converges_after_each_batch(spark, interrupted):
    vertices = small_table(
        spark, [(1, None), (2, 3), (3, None), (4, 0)], "id bigint, value int"
    )
    with Adjacency(edge_table(spark, [(1, 2), (2, 3), (3, 4)])) as adjacency:
        interrupted(
            lambda job_dir: SpreadMaximum(vertices, adjacency, job_dir),
            "id bigint, msg int",
            first_batch=[(4, 8), (1, None), (9, 50)],
            expected_after_first=[(1, None), (2, 3), (3, 3), (4, 8)],
            second_batch=[(1, 5), (4, 1)],
            expected_after_second=[(1, 5), (2, 5), (3, 5), (4, 8)],
        )


def test_route_quotes_deduplicates_redelivered_requests(spark, interrupted):
    costs = small_table(
        spark, [(1, 1, 0), (1, 2, 6)], "depot_id bigint, id bigint, cost bigint"
    )
    job = interrupted(
        lambda job_dir: RouteQuotes(costs, job_dir),
        SCHEMAS["route_requests"],
        first_batch=[(1, 1, 2, day(5)), (2, 2, 1, day(5))],
        expected_after_first=[(date(2024, 3, 5), 1, 1, 1, 6)],
        second_batch=[(1, 1, 2, day(5)), (3, 1, None, day(5)), (4, 1, 7, day(1))],
        expected_after_second=[
            (date(2024, 3, 5), 1, 2, 1, 6),
            (date(2024, 3, 1), 1, 1, 0, 0),
        ],
    )
    assert_rows(
        job.quotes.read().select("request_id", "cost"), [(1, 6), (3, None), (4, None)]
    )
    assert spark.read.format("statestore").load(f"{job.folder}/checkpoint").count() == 3
    assert "RocksDB" in Path(job.folder, "checkpoint/offsets/0").read_text()


def test_late_follows_update_counts_for_their_event_date(spark, interrupted):
    interrupted(
        lambda job_dir: DailyFollows(spark, job_dir, k=1),
        FOLLOW_SCHEMA,
        first_batch=[("x", "a", day(1)), ("x", "b", day(1)), ("x", "a", day(20))],
        expected_after_first=[
            (date(2024, 3, 1), 1, "a", 1),
            (date(2024, 3, 20), 1, "a", 1),
        ],
        second_batch=[("y", "b", day(1)), ("x", "a", day(1) + timedelta(hours=23))],
        expected_after_second=[
            (date(2024, 3, 1), 1, "b", 2),
            (date(2024, 3, 20), 1, "a", 1),
        ],
    )


def test_detects_follow_back_when_events_arrive_out_of_order(spark, interrupted):
    interrupted(
        lambda job_dir: FollowBacks(spark, job_dir),
        FOLLOW_SCHEMA,
        first_batch=[("a", "b", day(15)), ("d", "c", day(1)), ("c", "d", day(1))],
        expected_after_first=[("c", "d", day(1), day(1))],
        second_batch=[("b", "a", day(8)), ("b", "a", day(7)), ("d", "c", day(1))],
        expected_after_second=[("c", "d", day(1), day(1)), ("b", "a", day(8), day(15))],
    )


@pytest.mark.usefixtures("loops_leave_the_session_alone")
def test_late_edge_merges_two_components(spark, interrupted):
    interrupted(
        lambda job_dir: LiveComponents(spark, job_dir),
        "src bigint, dst bigint",
        first_batch=[(2, 3), (5, 4), (8, 9)],
        expected_after_first=[
            (2, 2, 2),
            (3, 2, 2),
            (4, 4, 2),
            (5, 4, 2),
            (8, 8, 2),
            (9, 8, 2),
        ],
        second_batch=[(3, 5), (5, 1), (9, 8), (7, 7)],
        expected_after_second=[
            *((member, 1, 5) for member in range(1, 6)),
            (8, 8, 2),
            (9, 8, 2),
        ],
    )


@pytest.mark.parametrize(
    "make_job, history, weeks",
    [(DailyFollows, "gains", 20), (FollowBacks, "follows", 8)],
)
def test_very_late_row_scans_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, make_job, history, weeks
):
    job = make_job(spark, str(tmp_path))

    def process_batch(batch_id, *follows):
        job.process(job.prepare(small_table(spark, follows, FOLLOW_SCHEMA)), batch_id)

    for week in range(weeks):
        process_batch(week, ("a", "b", day(1) + timedelta(weeks=week)))
    files_before = set(getattr(job, history).read().inputFiles())
    scanned_partitions = set()
    original_scan = PartitionedTable._scan

    def scan_spy(table, partition_dirs, schema):
        scanned_partitions.update(path.rpartition("=")[2] for path in partition_dirs)
        return original_scan(table, partition_dirs, schema)

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_scan", scan_spy)
        process_batch(
            weeks, ("b", "a", day(1)), ("b", "a", day(1) + timedelta(weeks=weeks))
        )
    assert len(scanned_partitions) <= 4
    assert len(files_before - set(getattr(job, history).read().inputFiles())) == 1
