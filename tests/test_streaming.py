"""Tests for the streaming jobs across multiple input batches, with restarts, crashes and late events."""

from __future__ import annotations

import os
import random
import threading
import time
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_data import to_arrow_table, write_table
from tests.support import (
    T0,
    make_event_rows,
    assert_matches_sql,
    at,
    make_request_rows,
    rows_of,
    settings,
)
from tidewatch.jobs import incremental, ingest, live
from tidewatch.operators.windows import Windows
from tidewatch.queries import ingest_sql, operators, streams, streams_sql
from tidewatch.sources.folders import Folder
from tidewatch.sources.lines import stream_text
from tidewatch.sources.tables import (
    ACCESS_LOG_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
    Feed,
    Table,
)
from tidewatch.sources.topics import FolderTopic, records_to_lines
from tidewatch.streaming import job as job_module
from tidewatch.streaming.intake import Ranges
from tidewatch.streaming.job import CONSOLE, StreamJob
from tidewatch.streaming.monitoring import lag_report
from tidewatch.streaming.replay import assign_replay_batch

WATERMARK_DELAY = "5 seconds"


class StreamHarness:
    """Test harness that appends input batches to a data directory and rebuilds the job on every start."""

    def __init__(self, spark, base_dir: Path):
        self._spark = spark
        self._data_dir = str(base_dir / "data")
        self._job_dir = base_dir / "job"
        self._files = count()
        self._set_ups = []
        self.files_per_batch = None
        self.ranges = Ranges()

    def add(self, add_queries, *tables: Table, **options) -> None:
        """Register `add_queries` to be called with the streams of `tables` whenever the job is built."""
        self._set_ups.append(
            lambda job: add_queries(job, *map(self._stream, tables), **options)
        )

    def deliver(self, table: Table, rows: list[tuple]) -> None:
        pq.write_table(
            to_arrow_table(rows, table.schema),
            f"{self._inbox(table)}/{next(self._files)}.parquet",
        )

    def topic(self) -> FolderTopic:
        return FolderTopic(self._inbox(BEHAVIOR_TOPIC))

    def job(self, count_state: bool = False) -> StreamJob:
        job = StreamJob(
            self._spark, str(self._job_dir), count_state=count_state, ranges=self.ranges
        )
        for setup in self._set_ups:
            setup(job)
        return job

    def catch_up_with(
        self, table: Table, rows: list[tuple], count_state: bool = False
    ) -> StreamJob:
        self.deliver(table, rows)
        job = self.job(count_state)
        job.catch_up()
        return job

    def run(self, rows_by_table: dict[Table, list[tuple]]) -> StreamJob:
        """Process each table in three batches, with a restart after the first and a crash after the second."""

        def write_batch_and_build_job(batch_index: int) -> StreamJob:
            for table, rows in rows_by_table.items():
                self.deliver(
                    table,
                    rows[
                        batch_index
                        * len(rows)
                        // 3 : (batch_index + 1)
                        * len(rows)
                        // 3
                    ],
                )
            return self.job()

        write_batch_and_build_job(0).catch_up()
        # Disable cleanup, since a crashed process would not run it.
        with patch.object(Folder, "discard"):
            write_batch_and_build_job(1).catch_up()
        self._forget_last_commits()
        job = write_batch_and_build_job(2)
        job.finish()
        return job

    def check(self, result_df, sql: str) -> None:
        assert assert_matches_sql(result_df, sql, self._data_dir) > 0

    def _inbox(self, table: Table) -> str:
        Path(table.path(self._data_dir)).mkdir(parents=True, exist_ok=True)
        return table.path(self._data_dir)

    def _stream(self, table: Table):
        if table is BEHAVIOR_TOPIC:
            return records_to_lines(
                self.topic().stream(self._spark, self.files_per_batch)
            )
        df = table.stream(self._spark, self._inbox(table), self.files_per_batch)
        return table.timed(df) if isinstance(table, Feed) else df

    def _forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in self._job_dir.glob("_checkpoints/*/commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def harness(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def generate_out_of_order_rows(
    *choices, seconds: int, disorder: int = 5
) -> list[tuple]:
    """Generate rows of one random value per `choices` entry and a time, each less than `disorder` seconds late."""
    rng = random.Random(seconds)
    events = [(*map(rng.choice, choices), rng.randrange(seconds)) for _ in range(240)]
    return sorted(
        events + events[:20], key=lambda event: event[-1] + rng.uniform(0, disorder - 1)
    )


def login_rows() -> list[tuple]:
    return make_event_rows(
        generate_out_of_order_rows(
            (1, 1, 2, None),
            ("a", "b", None),
            ("fail",) * 3 + ("success", None),
            seconds=120,
        )
    )


def order_rows() -> list[tuple]:
    return make_event_rows(
        generate_out_of_order_rows(
            (1, 1, 1, *range(20)),
            ("create", "create", "pay", "cancel", None),
            seconds=5_000,
        )
    )


def generate_behavior_rows(disorder: int = 5) -> list[tuple]:
    users = (1, 1, 1, 1, 2, 3, 4, None)
    behaviors = ("pv", "pv", "cart", "buy")
    events = generate_out_of_order_rows(
        users, range(5), (1,), behaviors, seconds=30_000, disorder=disorder
    )
    return [(*event[:-1], T0 + event[-1]) for event in events]


def topic_rows() -> list[tuple]:
    payloads = [",".join(map(str, row)) for row in generate_behavior_rows()]
    return [
        (offset, offset % 2, "test", None, payload, at(offset * 600))
        for offset, payload in enumerate(payloads)
    ]


def log_rows() -> list[tuple]:
    events = generate_out_of_order_rows("aabcde", seconds=200, disorder=10)
    return list(
        enumerate(
            f"{ip} - - {at(second):%d/%m/%Y:%H:%M:%S} +0000 GET /"
            for ip, second in events
        )
    )


def generate_request_rows() -> list[tuple]:
    events = generate_out_of_order_rows(
        "aab", (0, 0.001, 0.999), seconds=121, disorder=4
    )
    return make_request_rows(
        (ip, "/", second + fraction) for ip, fraction, second in events
    )


class TestRestartAndCrashRecovery:
    def test_hot_items(self, harness):
        records = topic_rows()
        harness.add(live.watch_items, BEHAVIOR_TOPIC, delay=WATERMARK_DELAY)
        job = harness.run({BEHAVIOR_TOPIC: records})
        harness.check(job.output("reports"), streams_sql.HOT_ITEMS_JOB)
        assert rows_of(job.output("raw_lines"), "record_offset", "line") == [
            (row[0], row[4]) for row in records
        ]
        assert rows_of(job.output("quarantine"), "record_offset") == [
            row[:1] for row in records if "None" in row[4]
        ]

    def test_hot_items_with_file_source_ahead_of_topic(self, harness):
        lines = [(line_no, row[4]) for line_no, row in enumerate(topic_rows()[170:])]

        def watch_both_sources(job, files_df, topic_df):
            live.watch_items(
                job,
                {"files": files_df, "topic": topic_df},
                delay=WATERMARK_DELAY,
                keep_rankings=True,
            )

        harness.add(watch_both_sources, BEHAVIOR_LINES, BEHAVIOR_TOPIC)
        job = harness.run({BEHAVIOR_LINES: lines, BEHAVIOR_TOPIC: topic_rows()})
        harness.check(job.output("rankings"), streams_sql.HOT_ITEMS_FILES_AND_TOPIC_JOB)
        assert (
            rows_of(
                job.output("raw_lines").filter(F.col("input") == "files"),
                "line_no",
                "line",
            )
            == lines
        )

    def test_hot_traffic(self, harness):
        harness.add(live.watch_traffic, ACCESS_LOG_LINES)
        harness.check(
            harness.run({ACCESS_LOG_LINES: log_rows()}).output("reports"),
            streams_sql.HOT_TRAFFIC_JOB,
        )

    def test_login_bursts(self, harness):
        harness.add(live.watch_login_bursts, LOGIN_EVENTS, delay=WATERMARK_DELAY)
        harness.check(
            harness.run({LOGIN_EVENTS: login_rows()}).output("alerts"),
            streams_sql.LOGIN_BURSTS_JOB,
        )

    def test_failure_sequences(self, harness):
        harness.add(live.watch_failure_sequences, LOGIN_EVENTS, delay=WATERMARK_DELAY)
        harness.check(
            harness.run({LOGIN_EVENTS: login_rows()}).output("alerts"),
            streams_sql.LOGIN_FAIL_SEQUENCES_JOB,
        )

    def test_order_timeouts(self, harness):
        harness.add(live.watch_orders, ORDER_EVENTS, delay=WATERMARK_DELAY)
        job = harness.run({ORDER_EVENTS: order_rows()})
        for name, status in (("successes", "success"), ("timeouts", "timeout")):
            results_df = job.output(name).select(
                "seq", "order_id", "status", "result_text"
            )
            harness.check(
                results_df,
                f"FROM ({streams_sql.ORDER_TIMEOUTS_JOB}) WHERE status = '{status}'",
            )

    def test_alert_feed(self, harness):
        harness.add(
            live.watch_alerts, LOGIN_EVENTS, ORDER_EVENTS, delay=WATERMARK_DELAY
        )
        alerts_df = harness.run(
            {LOGIN_EVENTS: login_rows(), ORDER_EVENTS: order_rows()}
        ).output("alerts")
        harness.check(
            alerts_df.select("kind", "seq", "subject_id", "alert_ts"),
            streams_sql.ALERT_FEED_STREAM,
        )

    def test_carts_sessions_and_visitors(self, harness):
        for add_queries in (live.watch_carts, live.watch_sessions, live.watch_visitors):
            harness.add(add_queries, BEHAVIOR_EVENTS, delay=WATERMARK_DELAY)
        job = harness.run({BEHAVIOR_EVENTS: generate_behavior_rows()})
        harness.check(
            job.output("successes").unionByName(job.output("timeouts")),
            streams_sql.CART_TIMEOUTS_STREAM,
        )
        harness.check(job.output("sessions"), streams_sql.USER_SESSIONS_STREAM)
        harness.check(job.output("visitors"), streams_sql.EXACT_WINDOW_VISITORS)

    def test_failed_login_traffic_and_client_rates(self, harness):
        harness.add(
            live.watch_failed_login_traffic,
            LOGIN_EVENTS,
            WEB_REQUESTS,
            delay=WATERMARK_DELAY,
        )
        harness.add(live.watch_client_rates, WEB_REQUESTS, delay=WATERMARK_DELAY)
        job = harness.run(
            {LOGIN_EVENTS: login_rows(), WEB_REQUESTS: generate_request_rows()}
        )
        harness.check(job.output("logins"), streams_sql.FAILED_LOGIN_TRAFFIC_STREAM)
        harness.check(job.output("counts"), streams_sql.CLIENT_WINDOW_COUNTS_STREAM)

    def test_deduplicates_logins_regardless_of_lateness(self, harness):
        duplicates = [(seq + 1_000, *rest) for seq, *rest in login_rows()[:50]]
        harness.add(live.deduplicate_logins, LOGIN_EVENTS)
        job = harness.run({LOGIN_EVENTS: login_rows() + duplicates})
        harness.check(job.output("logins"), streams_sql.LOGIN_DEDUP_STREAM)

    def test_archive_deduplicates_redelivered_records(self, harness):
        harness.add(
            lambda job: ingest.archive_topic(job, harness.topic().stream(job.spark))
        )
        job = harness.run({BEHAVIOR_TOPIC: topic_rows() + topic_rows()[::3]})
        harness.check(job.output("archive"), ingest_sql.TOPIC_ARCHIVE_STREAM)

    def test_item_rankings_and_order_states_with_out_of_order_events(self, harness):
        harness.add(incremental.keep_hot_item_board, BEHAVIOR_EVENTS)
        harness.add(incremental.keep_order_states, ORDER_EVENTS)
        job = harness.run(
            {
                BEHAVIOR_EVENTS: generate_behavior_rows(disorder=100_000),
                ORDER_EVENTS: order_rows()[::-1],
            }
        )
        harness.check(
            incremental.HotItemBoard(job.spark, job.folder.path).read(),
            streams_sql.HOT_ITEMS_LIVE_BOARD,
        )
        harness.check(
            incremental.OrderStates(job.spark, job.folder.path).read(),
            streams_sql.ORDER_STATE_UPSERT,
        )


class TestOutOfOrderBacklog:
    JOBS = {
        "items": (
            live.watch_items,
            BEHAVIOR_TOPIC,
            topic_rows,
            "reports",
            streams_sql.HOT_ITEMS_JOB,
        ),
        "traffic": (
            live.watch_traffic,
            ACCESS_LOG_LINES,
            log_rows,
            "reports",
            streams_sql.HOT_TRAFFIC_JOB,
        ),
        "bursts": (
            live.watch_login_bursts,
            LOGIN_EVENTS,
            login_rows,
            "alerts",
            streams_sql.LOGIN_BURSTS_JOB,
        ),
        "failures": (
            *(live.watch_failure_sequences, LOGIN_EVENTS, login_rows),
            *("alerts", streams_sql.LOGIN_FAIL_SEQUENCES_JOB),
        ),
        "orders": (
            live.watch_orders,
            ORDER_EVENTS,
            order_rows,
            None,
            streams_sql.ORDER_TIMEOUTS_JOB,
        ),
    }

    def shuffled_files(self, harness, job_name: str):
        """Set up a job on four files of randomly ordered rows and return a function that checks its output."""
        add_queries, table, make_rows, output_name, sql = self.JOBS[job_name]
        rows = make_rows()
        random.Random(0).shuffle(rows)
        for file_index in range(4):
            harness.deliver(table, rows[file_index::4])
        harness.add(add_queries, table)
        harness.ranges = Ranges(max_events=100)

        def check_output(job: StreamJob) -> None:
            if output_name:
                return harness.check(job.output(output_name), sql)
            results_df = job.output("successes").unionByName(job.output("timeouts"))
            return harness.check(
                results_df.select("seq", "order_id", "status", "result_text"), sql
            )

        return check_output

    @pytest.mark.parametrize("files_per_batch", [None, 1])
    @pytest.mark.parametrize("name", JOBS)
    def test_matches_batch_result_regardless_of_files_per_batch(
        self, harness, tmp_path, name, files_per_batch
    ):
        check_output, harness.files_per_batch = (
            self.shuffled_files(harness, name),
            files_per_batch,
        )
        job = harness.job()
        job.finish()
        check_output(job)
        [input_stats] = job.accounts().values()
        assert (input_stats.released.batches, input_stats.released.late) == (
            4 if files_per_batch else 1,
            0,
        )
        [commits_dir] = (
            path
            for path in tmp_path.glob("job/_checkpoints/*/commits")
            if "read-" not in path.parent.name
        )
        assert len(list(commits_dir.glob("[0-9]*"))) >= 4

    @pytest.mark.parametrize("step", ["/staged/orders/2", "/releases/0", "/0-1/events"])
    def test_recovers_from_crash_at_each_ingestion_step(
        self, harness, monkeypatch, step
    ):
        def failing_move(
            folder: Folder, target: Folder, original_move=Folder.move_to
        ) -> Folder:
            if target.path.endswith(step):
                raise InterruptedError
            return original_move(folder, target)

        monkeypatch.setattr(job_module, "_RANGES_PER_INBOX", 1)
        check_output, harness.files_per_batch = (
            self.shuffled_files(harness, "orders"),
            1,
        )
        with patch.object(Folder, "move_to", failing_move), pytest.raises(
            (InterruptedError, StreamingQueryException)
        ):
            harness.job().finish()
        job = harness.job()
        job.finish()
        check_output(job)


class TestWatermarksAndOutputTiming:
    def test_burst_is_emitted_as_soon_as_watermark_passes_its_window(self, harness):
        def process_failed_logins(first_seq, *users_and_seconds):
            rows = make_event_rows(
                [(user, "a", "fail", second) for user, second in users_and_seconds],
                first_seq,
            )
            return rows_of(
                harness.catch_up_with(LOGIN_EVENTS, rows).output("alerts"), "seq", "cnt"
            )

        harness.add(live.watch_login_bursts, LOGIN_EVENTS)
        assert process_failed_logins(0, (1, 0), (1, 1), (2, 2)) == []
        assert process_failed_logins(3, (1, 2), (3, 50), (3, 50)) == [(0, 3)]
        assert process_failed_logins(6, (4, 500)) == [(0, 3), (4, 2)]

    def test_payment_is_emitted_immediately_and_late_payment_is_dropped(self, harness):
        harness.add(live.watch_orders, ORDER_EVENTS)
        first_batch = [
            (1, "create", 0),
            (2, "create", 1),
            (2, "pay", 2),
            (3, "modify", 10),
        ]
        job = harness.catch_up_with(ORDER_EVENTS, make_event_rows(first_batch))
        assert rows_of(job.output("successes"), "result_text") == [
            ("OrderResult(2,success)",)
        ]
        assert rows_of(job.output("timeouts")) == []
        assert rows_of(
            lag_report(job.spark, {"orders": job}), "late_rows", "pending_rows"
        ) == [(0, None)]

        second_batch = [(1, "pay", 5), (3, "modify", 901), (4, "pay", 901)]
        job = harness.catch_up_with(
            ORDER_EVENTS, make_event_rows(second_batch, first_seq=4), count_state=True
        )
        assert rows_of(job.output("timeouts"), "result_text", "deadline") == [
            ("OrderResult(1,timeout)", at(900))
        ]
        report_df = lag_report(job.spark, {"orders": job})
        columns = (
            "input_rows",
            "latest_event_ts",
            "watermark_lag_ms",
            "late_rows",
            "pending_rows",
        )
        # Two rows are pending at second 901: the last payment, and the timer for order 2's deadline.
        assert rows_of(report_df, *columns) == [(7, at(901), 1, 1, 2)]
        assert rows_of(job.output("late/orders"), "order_id", "ts") == [(1, at(5))]

    def test_lag_grows_with_backlog_and_totals_survive_progress_eviction(
        self, spark, harness
    ):
        harness.add(live.watch_login_bursts, LOGIN_EVENTS)
        with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
            for seq, second in enumerate((100, 50, 200)):
                job = harness.catch_up_with(
                    LOGIN_EVENTS, make_event_rows([(1, "a", "fail", second)], seq)
                )
        harness.deliver(
            LOGIN_EVENTS, make_event_rows([(1, "a", "fail", 260)], first_seq=3)
        )
        columns = (
            "batches",
            "input_rows",
            "waiting_rows",
            "late_rows",
            "watermark_lag_ms",
        )
        assert rows_of(lag_report(spark, {"bursts": job}), *columns) == [
            (4, 4, 1, 1, 60_001)
        ]

    def test_window_closes_at_last_millisecond_and_equal_timestamps_are_not_late(
        self, harness
    ):
        minute_windows = Windows("1 minute", "1 minute")
        harness.add(
            live.watch_client_rates,
            WEB_REQUESTS,
            windows=minute_windows,
            delay="1 millisecond",
        )
        job = harness.catch_up_with(
            WEB_REQUESTS, make_request_rows([("a", "/", 5), ("a", "/", 59.999)])
        )
        assert rows_of(job.output("counts")) == []
        job = harness.catch_up_with(
            WEB_REQUESTS, make_request_rows([("a", "/", 59.999), ("a", "/", 60)])
        )
        assert rows_of(job.output("counts")) == [("a", at(60), 3)]
        job = harness.catch_up_with(
            WEB_REQUESTS, make_request_rows([("a", "/", 60), ("a", "/", 120)])
        )
        assert rows_of(job.output("counts")) == [("a", at(60), 3), ("a", at(120), 2)]

    def test_late_view_is_counted_in_open_visitor_windows(self, harness):
        harness.add(
            live.watch_visitors,
            BEHAVIOR_EVENTS,
            windows=Windows("20 seconds", "10 seconds"),
        )
        harness.catch_up_with(
            BEHAVIOR_EVENTS, [(1, 1, 1, "pv", T0 + 1), (1, 1, 1, "pv", T0 + 15)]
        )
        job = harness.catch_up_with(
            BEHAVIOR_EVENTS, [(2, 1, 1, "pv", T0 + 5), (1, 1, 1, "buy", T0 + 99)]
        )
        assert rows_of(job.output("visitors")) == [
            (at(10), 1, 1),
            (at(20), 3, 2),
            (at(30), 1, 1),
        ]

    def test_non_view_events_close_item_windows(self, harness):
        payloads = [f"1,10,1,pv,{T0}", f"1,10,1,buy,{T0 + 600}"]
        records = [
            (offset, 0, "test", None, payload, at(0))
            for offset, payload in enumerate(payloads)
        ]
        harness.add(live.watch_items, BEHAVIOR_TOPIC)
        job = harness.catch_up_with(BEHAVIOR_TOPIC, records)
        assert rows_of(job.output("reports"), "window_end") == [(at(300),), (at(600),)]

    def test_late_event_is_counted_only_in_open_windows(self, harness):
        harness.add(
            live.watch_client_rates,
            WEB_REQUESTS,
            windows=Windows("20 seconds", "10 seconds"),
            delay=WATERMARK_DELAY,
        )
        harness.catch_up_with(
            WEB_REQUESTS, make_request_rows([("a", "/", 101), ("b", "/", 115)])
        )
        job = harness.catch_up_with(
            WEB_REQUESTS, make_request_rows([("late", "/", 105), ("c", "/", 999)])
        )
        assert rows_of(job.output("counts").filter(F.col("ip") == "late")) == [
            ("late", at(120), 1)
        ]
        assert lag_report(job.spark, {"rates": job}).first().late_rows == 1

    def test_deduplication_emits_previously_unseen_late_login(self, harness):
        harness.add(live.deduplicate_logins, LOGIN_EVENTS)
        harness.catch_up_with(
            LOGIN_EVENTS,
            make_event_rows([(1, "a", "fail", 0), (2, "b", "fail", 1_000_000)]),
        )
        job = harness.catch_up_with(
            LOGIN_EVENTS,
            make_event_rows([(1, "a", "fail", 0), (3, "c", "fail", 0)], first_seq=2),
        )
        assert rows_of(job.output("logins"), "user_id") == [(1,), (2,), (3,)]


def test_item_job_reads_each_line_once_and_does_not_print_raw_lines(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.csv").write_text(
        f"1,7,1,pv,{T0}\r\n1,8,1,buy,{T0}\nbroken\n"
    )
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda line: read_count.add(1) or line).asNondeterministic()
    job = StreamJob(spark, str(tmp_path / "job"), CONSOLE)
    live.watch_items(
        job,
        stream_text(spark, str(tmp_path / "in")).withColumn(
            "line", count_reads_udf("line")
        ),
    )
    job.finish()
    stdout = capsys.readouterr().out
    assert "商品ID=7" in stdout and "broken" not in stdout
    assert read_count.value == job.output("raw_lines").count() == 3
    assert rows_of(job.output("quarantine"), "line") == [("broken",)]


def test_broker_job_resumes_after_emitting_partial_output(spark, tmp_path, monkeypatch):
    def record_and_finish(job: StreamJob, original_finish=StreamJob.finish) -> None:
        windows_before_finish.extend(rows_of(job.output("reports"), "window_end"))
        original_finish(job)

    windows_before_finish = []
    monkeypatch.setattr(StreamJob, "finish", record_and_finish)
    lines = list(enumerate(f"1,7,1,pv,{T0 + second}" for second in (900, 0, 600, 300)))
    assert (
        streams.hot_items_from_broker(
            spark, write_table(tmp_path, BEHAVIOR_LINES, lines)
        ).count()
        == 15
    )
    assert windows_before_finish == [(at(300),)]


def test_archive_does_not_scan_other_date_partitions(harness, tmp_path):
    harness.add(
        lambda job: ingest.archive_topic(job, harness.topic().stream(job.spark))
    )
    # Deliberately corrupt: listing this partition together with the others would fail the job.
    corrupt_partition = tmp_path / "job/archive/append_date=2001-01-01/unknown=1"
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part.parquet").write_text("not Parquet")
    harness.catch_up_with(BEHAVIOR_TOPIC, topic_rows()[:2])
    job = harness.catch_up_with(BEHAVIOR_TOPIC, topic_rows()[:3])
    assert rows_of(job.output("archive/append_date=2017-11-26"), "record_offset") == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_replay_batch_boundaries_are_exact_regardless_of_partitioning(
    spark, partitions
):
    df = spark.range(-1, 90_001, numPartitions=partitions).withColumn(
        "order", F.when(F.col("id") >= 0, F.col("id"))
    )
    batch_bounds_df = df.groupBy(assign_replay_batch(df, F.col("order"), 3)).agg(
        F.min("id"), F.max("id")
    )
    assert rows_of(batch_bounds_df) == [
        (0, -1, 30_000),
        (1, 30_001, 60_000),
        (2, 60_001, 90_000),
    ]


def test_replay_drops_late_events_only_from_windows_closed_by_earlier_batch(
    spark, tmp_path
):
    data_dir = write_table(
        tmp_path,
        WEB_REQUESTS,
        make_request_rows(("a", "/", second) for second in (0, 40, 1, 100)),
    )
    counts = dict(
        rows_of(operators.late_data_drop(spark, data_dir), "window_end", "cnt")
    )
    assert [counts[at(end)] for end in (5, 30, 35, 45, 65, 105)] == [1, 1, 2, 3, 1, 1]
    assert sum(counts.values()) == 4 * 12 - 6


def test_retains_only_two_state_tables_across_micro_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for second in range(4):
        file = tmp_path / "in" / f"{second}.parquet"
        pq.write_table(
            to_arrow_table(
                make_event_rows([(1, "a", "fail", second)] * 2, 2 * second),
                LOGIN_EVENTS.schema,
            ),
            file,
        )
        os.utime(file, (T0 + second, T0 + second))
    job = StreamJob(spark, str(tmp_path / "job"), ranges=Ranges(max_events=2))
    events_df = LOGIN_EVENTS.timed(
        LOGIN_EVENTS.stream(spark, str(tmp_path / "in"), files_per_batch=1)
    )
    live.watch_failure_sequences(job, events_df)
    job.finish()
    assert rows_of(job.output("alerts"), "seq") == [(0,), (1,), (2,), (3,)]
    assert len(list(tmp_path.glob("job/_carried/*/*"))) == 2
    assert list(tmp_path.glob("job/_intake/**/*.parquet")) == []


def test_lag_report_covers_five_main_jobs(spark, small_data_dir):
    report = {
        row.job: row
        for row in streams.stream_lag_report(spark, small_data_dir).collect()
    }
    latest_login_ts = (
        LOGIN_EVENTS.events(spark, small_data_dir).agg(F.max("ts")).first()[0]
    )
    assert report.keys() == {
        "hot_items",
        "hot_traffic",
        "login_bursts",
        "login_fail_sequences",
        "order_timeouts",
    }
    assert all(
        row.waiting_rows > 0 and row.watermark_lag_ms > 3_600_000
        for row in report.values()
    )
    assert report["login_bursts"].late_rows == report["login_fail_sequences"].late_rows
    assert (
        report["hot_traffic"].input_rows
        == ACCESS_LOG_LINES.load(spark, small_data_dir).count()
    )
    assert report["login_bursts"].latest_event_ts == latest_login_ts
    # The last order event processed is a cancellation, long after every deadline.
    assert report.pop("order_timeouts").pending_rows == 0
    assert all(row.pending_rows > 0 for row in report.values())


class TestLifeCycle:
    # A synthetic log line and a truncated copy of it.
    LINE, BROKEN = "10.0.0.1 - - 26/11/2017:01:00:00 +0000 GET /\n", "10.0.0.1 - -\n"

    def traffic_job(self, spark, tmp_path, log_text, sink="files", **options):
        (tmp_path / "log").mkdir(exist_ok=True)
        (tmp_path / "log" / "access.log").write_text(log_text)
        job = StreamJob(spark, str(tmp_path / "job"), sink)
        lines_df = stream_text(spark, str(tmp_path / "log"))
        live.watch_traffic(
            job, lines_df, windows=Windows("5 seconds", "5 seconds"), **options
        )
        return job

    def test_console_sink_prints_full_reports_and_still_writes_quarantine(
        self, spark, tmp_path, capsys
    ):
        self.traffic_job(spark, tmp_path, self.LINE + self.BROKEN, CONSOLE).finish()
        assert (
            "时间：2017-11-26 01:00:14.999\nNo1:  商品ID=10.0.0.1  浏览量=1\n"
            in capsys.readouterr().out
        )
        assert not (tmp_path / "job" / "reports").exists()
        assert rows_of(
            spark.read.parquet(str(tmp_path / "job" / "quarantine")), "reason"
        ) == [("short",)]

    def test_strict_job_fails_on_malformed_line_and_stops_all_queries(
        self, spark, tmp_path
    ):
        with pytest.raises(StreamingQueryException, match=r"malformed line \(short\)"):
            self.traffic_job(
                spark, tmp_path, self.LINE + self.BROKEN, strict=True
            ).catch_up()
        assert spark.streams.active == []

    def test_finish_is_idempotent_and_finished_job_rejects_input(self, spark, tmp_path):
        original_conf = spark.conf.getAll
        job = self.traffic_job(spark, tmp_path, self.LINE)
        job.finish()
        job.finish()
        assert rows_of(job.output("reports"), "window_end") == [(at(5),)]
        with pytest.raises(RuntimeError, match="was finished"):
            job.catch_up()
        assert spark.conf.getAll == original_conf

    def test_follow_processes_new_files_until_stopped(self, spark, tmp_path):
        job = self.traffic_job(spark, tmp_path, self.LINE)
        input_row_counts = []
        job.on_progress = lambda: input_row_counts.append(
            lag_report(spark, {"traffic": job}).first().input_rows
        )
        job_thread = threading.Thread(target=job.follow, args=("100 milliseconds",))
        job_thread.start()
        try:
            deadline = time.monotonic() + 120
            while not input_row_counts and time.monotonic() < deadline:
                time.sleep(0.2)
            (tmp_path / "later.log").write_text(
                self.LINE.replace("01:00:00", "01:05:00")
            )
            (tmp_path / "later.log").rename(tmp_path / "log" / "later.log")
            while (
                not list(tmp_path.glob("job/reports/*/_SUCCESS"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            job.stop()
            job_thread.join()
        assert rows_of(job.output("reports"), "window_end") == [(at(5),)]
        assert (input_row_counts[0], input_row_counts[-1]) == (1, 2)
