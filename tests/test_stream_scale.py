"""Tests for state store size and rows per task in the streaming jobs. All lines and events are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_table
from tests.support import T0, assert_matches_sql, at, make_request_rows, rows_of
from tests.test_streaming import StreamHarness
from tidewatch.jobs import live
from tidewatch.queries import streams, streams_sql
from tidewatch.sources import tables
from tidewatch.streaming import intake
from tidewatch.streaming.job import StreamJob

KEYS = range(300)
# Twelve windows for the events of one pane, and twelve for each of the two end-of-stream markers.
N_WINDOWS = 36


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"), count_state=True)


@pytest.fixture
def stream(spark, tmp_path_factory):
    return lambda table, rows: table.stream(
        spark, table.path(write_table(tmp_path_factory.mktemp("in"), table, rows))
    )


@pytest.fixture
def state_sizes(monkeypatch):
    """Record the state store row counts after each micro-batch."""
    sizes = []

    def record_state_sizes(job, queries, original_await=StreamJob._await):
        original_await(job, queries)
        progress_updates = (
            progress for query in queries for progress in query.recentProgress
        )
        sizes.extend(
            state.numRowsTotal
            for progress in progress_updates
            for state in progress.stateOperators
        )

    monkeypatch.setattr(StreamJob, "_await", record_state_sizes)
    return sizes


def make_view_lines(item_ids) -> list[tuple]:
    return list(enumerate(f"1,{item_id},1,pv,{T0}" for item_id in item_ids))


def test_multi_source_ranking_state_does_not_grow_with_item_count(
    job, stream, state_sizes
):
    files_df, topic_df = (
        stream(tables.BEHAVIOR_LINES, make_view_lines(item_ids))
        for item_ids in (KEYS, (7, 7, 250))
    )
    live.watch_items(job, {"files": files_df, "topic": topic_df}, keep_rankings=True)
    job.finish()
    top_items = [(1, 7, 3), (2, 250, 2), (3, 0, 1)]
    assert rows_of(job.output("rankings")) == [
        (at(end), *row) for end in range(300, 3601, 300) for row in top_items
    ]
    assert 0 < max(state_sizes) <= N_WINDOWS


def test_range_is_written_to_inbox_files_of_bounded_size(
    job, stream, tmp_path, monkeypatch
):
    rows_per_file = []

    def record_rows_per_file(job, queries, original_await=StreamJob._await):
        rows_per_file.extend(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("job/_intake/inbox/**/*.parquet")
        )
        original_await(job, queries)

    monkeypatch.setattr(StreamJob, "_await", record_rows_per_file)
    monkeypatch.setattr("tidewatch.streaming.intake._EVENTS_PER_PARTITION", 50)
    live.watch_items(job, stream(tables.BEHAVIOR_LINES, make_view_lines(KEYS)))
    job.finish()
    assert job.output("reports").count() == 12
    assert sum(rows_per_file) >= len(KEYS) and max(rows_per_file) <= 50


def test_client_rate_state_does_not_grow_with_client_count(job, stream, state_sizes):
    requests_df = stream(
        tables.WEB_REQUESTS,
        [(key, str(key), "-", "GET", "/", T0 * 1000) for key in KEYS],
    )
    live.watch_client_rates(job, tables.WEB_REQUESTS.timed(requests_df))
    job.finish()
    assert rows_of(job.output("counts")) == sorted(
        (str(key), at(end), 1) for key in KEYS for end in range(5, 61, 5)
    )
    assert 0 < max(state_sizes) <= N_WINDOWS


def test_traffic_ranking_state_does_not_replicate_clients_per_window(
    job, stream, state_sizes
):
    lines = (f"c{key} - - {at(0):%d/%m/%Y:%H:%M:%S} +0000 GET /" for key in (*KEYS, 9))
    live.watch_traffic(job, stream(tables.ACCESS_LOG_LINES, list(enumerate(lines))))
    job.finish()
    reports = [report for _, report in rows_of(job.output("reports"))]
    assert len(reports) == 12 and all(
        "No1:  商品ID=c9  浏览量=2\nNo2:  商品ID=c0 " in report for report in reports
    )
    assert 0 < max(state_sizes) <= N_WINDOWS


def check_traffic_reports(spark, folder, seconds) -> None:
    """Check the traffic job against its reference SQL, with one request from a distinct client per time offset."""
    lines = (
        f"c{key} - - {at(second):%d/%m/%Y:%H:%M:%S} +0000 GET /"
        for key, second in enumerate(seconds)
    )
    data_dir = write_table(folder, tables.ACCESS_LOG_LINES, list(enumerate(lines)))
    assert (
        assert_matches_sql(
            streams.hot_traffic_job(spark, data_dir),
            streams_sql.HOT_TRAFFIC_JOB,
            data_dir,
        )
        > 0
    )


@pytest.mark.parametrize(
    "seconds", [range(1_200), [0, 100] * 600], ids=["steady", "floods"]
)
def test_range_writes_are_split_across_tasks(spark, tmp_path, monkeypatch, seconds):
    rows_by_task = Counter()

    def record_rows_by_task(*args, original_write=intake._write_ranges):
        original_write(*args)
        task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        rows_by_task.update(rows_of(spark.read.parquet(args[-1].path).select(task_id)))

    monkeypatch.setattr(intake, "_write_ranges", record_rows_by_task)
    monkeypatch.setattr(intake, "_EVENTS_PER_PARTITION", 100)
    monkeypatch.setattr(intake, "_EVENTS_PER_MERGE_TASK", 100)
    check_traffic_reports(spark, tmp_path, seconds)
    assert rows_by_task.total() >= len(seconds) and max(rows_by_task.values()) <= 200


def test_read_and_merge_parallelism_scales_with_backlog(spark, tmp_path, monkeypatch):
    max_partition_sizes = []
    original_conf = spark.conf.getAll

    def get_max_partition_size(df) -> int:
        return max(
            Counter(
                df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
            ).values()
        )

    def record_read_sizes(
        self, staged, n_events, original_cuts=intake.IngestionManager._cuts
    ):
        max_partition_sizes.extend(map(get_max_partition_size, staged))
        return original_cuts(self, staged, n_events)

    def record_merge_size(df, *args, original_write=intake._write_ranges):
        max_partition_sizes.append(get_max_partition_size(df))
        original_write(df, *args)

    monkeypatch.setattr(intake.IngestionManager, "_cuts", record_read_sizes)
    monkeypatch.setattr(intake, "_write_ranges", record_merge_size)
    monkeypatch.setattr(intake, "_EVENTS_PER_PARTITION", 50)
    monkeypatch.setattr(intake, "_EVENTS_PER_MERGE_TASK", 50)
    check_traffic_reports(spark, tmp_path, range(1_200))
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 100
    assert spark.conf.getAll == original_conf


def test_multi_task_release_routes_late_events_to_side_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "_EVENTS_PER_MERGE_TASK", 1)
    harness = StreamHarness(spark, tmp_path)
    harness.add(live.watch_client_rates, tables.WEB_REQUESTS)
    harness.catch_up_with(
        tables.WEB_REQUESTS, make_request_rows([("a", "/", 0), ("b", "/", 500)])
    )
    job = harness.catch_up_with(
        tables.WEB_REQUESTS, make_request_rows([("late", "/", 1), ("c", "/", 999)])
    )
    assert rows_of(job.output("late/requests"), "ip", "ts") == [("late", at(1))]
    assert job.accounts()["requests"].released.late == 1
    assert (
        rows_of(job.output("counts"), "ip", "cnt") == [("a", 1)] * 12 + [("b", 1)] * 12
    )


@pytest.mark.parametrize(
    ("watch", "wake_ups"),
    [(live.watch_login_bursts, 1), (live.watch_failure_sequences, 0)],
)
def test_buffered_events_are_pending_and_state_holds_only_timestamps(
    job, stream, state_sizes, watch, wake_ups
):
    logins_df = stream(
        tables.LOGIN_EVENTS, [(key, key, "a", "fail", T0) for key in KEYS]
    )
    watch(job, tables.LOGIN_EVENTS.timed(logins_df))
    job.catch_up()
    assert job.pending_rows == len(KEYS) + wake_ups
    assert max(state_sizes) == 1 + wake_ups


def test_pending_rows_counts_each_key_once_per_open_window(job, stream):
    live.watch_items(
        job,
        stream(
            tables.BEHAVIOR_LINES,
            [*make_view_lines(KEYS), (-1, f"1,0,1,pv,{T0 + 600}")],
        ),
    )
    job.catch_up()
    assert job.pending_rows == 10 * len(KEYS) + 2
