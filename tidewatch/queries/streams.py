"""Queries that run the streaming jobs against stored tables.

Most process their table as a backlog and then signal end of input, so no rows are late or left pending. Even a
small backlog is split into at least two time ranges, so state carries over between them as on a live stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import incremental, live
from tidewatch.session import scratch_folder
from tidewatch.sources.lines import parse_behavior
from tidewatch.sources.tables import (
    ACCESS_LOG_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
)
from tidewatch.sources.topics import FolderTopic, records_to_lines
from tidewatch.streaming.intake import Ranges
from tidewatch.streaming.job import StreamJob
from tidewatch.streaming.monitoring import lag_report
from tidewatch.streaming.replay import StreamReplay, assign_replay_batch

_SEVERAL_RANGES = Ranges(at_least=2)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and report the three most viewed items of the last hour, every five minutes."""
    lines = records_to_lines(FolderTopic(BEHAVIOR_TOPIC.path(data_dir)).stream(spark))
    return _run_to_completion(live.watch_items, lines).output("reports")


def hot_items_files_and_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most viewed items per one-hour sliding window across the file and topic streams."""
    file_lines = BEHAVIOR_LINES.stream(spark, BEHAVIOR_LINES.path(data_dir))
    topic_lines = records_to_lines(
        FolderTopic(BEHAVIOR_TOPIC.path(data_dir)).stream(spark)
    )
    job = _create_job(spark, ranges=_SEVERAL_RANGES)
    live.watch_items(
        job, {"files": file_lines, "topic": topic_lines}, keep_rankings=True
    )
    job.finish()
    return job.output("rankings")


def hot_items_from_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour lines in two batches split by event time, restarting the hot items job between them.

    Uses a folder-backed topic. Substitute `KafkaTopic` when a broker is available.
    """
    topic = FolderTopic(scratch_folder(spark, "topic"))
    job_folder = scratch_folder(spark, "stream")
    lines = parse_behavior(BEHAVIOR_LINES.load(spark, data_dir))
    batch_col = assign_replay_batch(lines, F.unix_micros("ts"), deliveries=2)
    for batch_id, run_job in enumerate((StreamJob.catch_up, StreamJob.finish)):
        topic.publish(lines.filter(batch_col == batch_id))
        job = StreamJob(spark, job_folder)
        live.watch_items(job, records_to_lines(topic.stream(spark)))
        run_job(job)
    return job.output("reports")


def hot_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and report the top three clients by requests in the last minute, every five seconds."""
    lines = ACCESS_LOG_LINES.stream(spark, ACCESS_LOG_LINES.path(data_dir))
    return _run_to_completion(live.watch_traffic, lines).output("reports")


def login_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each burst of two or more logins by a user within two seconds."""
    return _run_to_completion(
        live.watch_login_bursts, LOGIN_EVENTS.event_stream(spark, data_dir)
    ).output("alerts")


def login_fail_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each sequence of five failures by a user in under ten seconds, the first two consecutive."""
    return _run_to_completion(
        live.watch_failure_sequences, LOGIN_EVENTS.event_stream(spark, data_dir)
    ).output("alerts")


def order_timeouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within 15 minutes or timed out, and union the two outputs."""
    job = _run_to_completion(
        live.watch_orders, ORDER_EVENTS.event_stream(spark, data_dir)
    )
    results = job.output("successes").unionByName(job.output("timeouts"))
    return results.select("seq", "order_id", "status", "result_text")


def alert_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine alerts for five failed logins and for order timeouts into one table, using a single job."""
    streams = LOGIN_EVENTS.event_stream(spark, data_dir), ORDER_EVENTS.event_stream(
        spark, data_dir
    )
    return (
        _run_to_completion(live.watch_alerts, *streams)
        .output("alerts")
        .select("kind", "seq", "subject_id", "alert_ts")
    )


def cart_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cart item as purchased within 15 minutes or abandoned, and union the two outputs."""
    job = _run_to_completion(
        live.watch_carts, BEHAVIOR_EVENTS.event_stream(spark, data_dir)
    )
    return job.output("successes").unionByName(job.output("timeouts"))


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events with a 30-minute inactivity gap."""
    return _run_to_completion(
        live.watch_sessions, BEHAVIOR_EVENTS.event_stream(spark, data_dir)
    ).output("sessions")


def approx_window_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view count and approximate distinct visitor count per one-hour sliding window."""
    return _run_to_completion(
        live.watch_visitors, BEHAVIOR_EVENTS.event_stream(spark, data_dir)
    ).output("visitors")


def client_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client and one-minute sliding window, for use in rate limiting."""
    return _run_to_completion(
        live.watch_client_rates, WEB_REQUESTS.event_stream(spark, data_dir)
    ).output("counts")


def failed_login_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each failed login with its IP address's web request activity in the preceding minute."""
    streams = LOGIN_EVENTS.event_stream(spark, data_dir), WEB_REQUESTS.event_stream(
        spark, data_dir
    )
    return _run_to_completion(live.watch_failed_login_traffic, *streams).output(
        "logins"
    )


def login_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logins so that redelivered events do not raise false burst alerts."""
    return _run_to_completion(
        live.deduplicate_logins, LOGIN_EVENTS.event_stream(spark, data_dir)
    ).output("logins")


def hot_items_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot items leaderboard after replaying behaviour events in three batches, restarting for each."""
    job = _create_job(spark)
    replay = StreamReplay(deliveries=3)
    events = replay.stream(BEHAVIOR_EVENTS.load(spark, data_dir), order="event_time")
    leaderboard = incremental.keep_hot_item_board(job, BEHAVIOR_EVENTS.timed(events))
    replay.run(job)
    return leaderboard.read()


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's state after replaying order events in three batches, restarting for each."""
    job = _create_job(spark)
    replay = StreamReplay(deliveries=3)
    events = replay.stream(ORDER_EVENTS.load(spark, data_dir), order="seq")
    state_table = incremental.keep_order_states(job, ORDER_EVENTS.timed(events))
    replay.run(job)
    return state_table.read()


def stream_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark, late rows and pending state of the five main jobs, using their live watermark delays.

    Inputs are replayed in arrival order in three batches. The last batch is left unprocessed.
    """
    replay = StreamReplay(deliveries=3)
    records = replay.stream(
        FolderTopic(BEHAVIOR_TOPIC.path(data_dir)).read(spark),
        F.unix_micros("appended_at"),
    )
    log_lines = replay.stream(ACCESS_LOG_LINES.load(spark, data_dir), "line_no")
    logins = LOGIN_EVENTS.timed(
        replay.stream(LOGIN_EVENTS.load(spark, data_dir), "seq")
    )
    orders = ORDER_EVENTS.timed(
        replay.stream(ORDER_EVENTS.load(spark, data_dir), "seq")
    )
    job_specs = {
        "hot_items": (live.watch_items, records_to_lines(records)),
        "hot_traffic": (live.watch_traffic, log_lines),
        "login_bursts": (live.watch_login_bursts, logins),
        "login_fail_sequences": (live.watch_failure_sequences, logins),
        "order_timeouts": (live.watch_orders, orders),
    }
    jobs = {name: _create_job(spark, count_state=True) for name in job_specs}
    for name, (add_queries, stream) in job_specs.items():
        add_queries(jobs[name], stream)
    replay.run(*jobs.values(), left_waiting=1)
    return lag_report(spark, jobs)


def _create_job(spark: SparkSession, **options) -> StreamJob:
    return StreamJob(spark, scratch_folder(spark, "stream"), **options)


def _run_to_completion(
    add_queries: Callable[..., None], *streams: DataFrame
) -> StreamJob:
    job = _create_job(streams[0].sparkSession, ranges=_SEVERAL_RANGES)
    add_queries(job, *streams)
    job.finish()
    return job
