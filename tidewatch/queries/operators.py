"""Example queries that each demonstrate one operator, as a starting point for new analyses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import fields, times
from tidewatch.functions.text import record_text
from tidewatch.jobs.live import TRAFFIC_HEADER_DELAY
from tidewatch.operators import ranking
from tidewatch.operators.bursts import bursts, ticks
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import (
    Pattern,
    last_following_event,
    matches,
    timeouts,
)
from tidewatch.operators.windows import Windows, explode_windows, aggregate_windows
from tidewatch.plans import items, logins, orders, traffic
from tidewatch.plans.lateness import IN_ORDER_DELAY, TRAFFIC_DELAY
from tidewatch.session import scratch_folder
from tidewatch.sources.lines import ACCESS_LOG_POSITIONS, BEHAVIOR_POSITIONS
from tidewatch.sources.outputs import write_by_route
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
from tidewatch.streaming.intake import StreamInput
from tidewatch.streaming.job import StreamJob
from tidewatch.streaming.replay import StreamReplay
from tidewatch.streaming.windows import add_counts, add_ranking, count_by_window

_MINUTES = Windows("1 minute", "1 minute")


def topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's payloads as lines with their source partition and offset."""
    job = StreamJob(spark, scratch_folder(spark, "topic-lines"))
    job.append(
        "lines",
        records_to_lines(FolderTopic(BEHAVIOR_TOPIC.path(data_dir)).stream(spark)),
    )
    job.catch_up()
    return job.output("lines")


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins with a valid event time, converted to a timestamp."""
    return LOGIN_EVENTS.events(spark, data_dir)


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter behaviour events to page views with a non-null item ID."""
    return items.views(BEHAVIOR_EVENTS.events(spark, data_dir), "item_id")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each behaviour line into an array of all its fields."""
    field_array = fields.split_fields(F.col("line"), ",")
    return BEHAVIOR_LINES.load(spark, data_dir).select(
        "line_no", field_array.alias("fields")
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast each behaviour line's three IDs to integers. Malformed or out-of-range values become null."""
    field_array = fields.split_fields(F.col("line"), ",", len(BEHAVIOR_POSITIONS))
    id_types = {"user_id": "long", "item_id": "long", "category_id": "int"}
    id_cols = {
        name: fields.strict_integer(F.get(field_array, BEHAVIOR_POSITIONS[name]), dtype)
        for name, dtype in id_types.items()
    }
    return BEHAVIOR_LINES.load(spark, data_dir).select(
        "line_no", *alias_columns(**id_cols)
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch milliseconds of each usable request as an instant and a UTC day."""
    return WEB_REQUESTS.events(spark, data_dir).select(
        "seq", "ts", times.utc_date("ts").alias("day")
    )


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's raw time field and its parsed timestamp (null if invalid)."""
    raw_time = F.get(
        fields.split_fields(F.col("line"), " "), ACCESS_LOG_POSITIONS["ts"]
    )
    time_cols = alias_columns(written=raw_time, ts=fields.log_time(raw_time))
    return ACCESS_LOG_LINES.load(spark, data_dir).select("line_no", *time_cols)


def format_window_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the end time and report header time of each one-minute sliding window that has requests."""
    window_counts = aggregate_windows(
        WEB_REQUESTS.events(spark, data_dir), [], traffic.SLIDING_MINUTE
    )
    header = times.format_utc_timestamp(times.later("window_end", TRAFFIC_HEADER_DELAY))
    return window_counts.select(
        "window_end",
        *alias_columns(
            end_text=times.format_utc_timestamp("window_end"), header_text=header
        ),
    )


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the most viewed items as a text report for each one-hour sliding window."""
    return ranking.format_ranking_reports(
        items.hot_items(BEHAVIOR_EVENTS.events(spark, data_dir)), "item_id"
    )


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order event as a line of text."""
    text = record_text("OrderEvent", "order_id", "event_type", "event_time")
    return ORDER_EVENTS.load(spark, data_dir).select("seq", text.alias("text"))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per order with its creation time, payment time and event count."""
    return orders.aggregate_order_states(ORDER_EVENTS.events(spark, data_dir)).drop(
        "last"
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each purchase into the twelve one-hour sliding windows that contain it."""
    windows = items.SLIDING_HOUR
    purchases = BEHAVIOR_EVENTS.events(spark, data_dir).filter(
        F.col("behavior") == items.BUY
    )
    bounds = alias_columns(start=windows.start("ts"), stop=windows.stop("ts"))
    return explode_windows(
        purchases.select("user_id", "item_id", "ts", *bounds), windows
    )


def windowed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per user and one-hour sliding window."""
    failures = LOGIN_EVENTS.events(spark, data_dir).filter(
        logins.is_failure() & all_not_null("user_id")
    )
    return aggregate_windows(failures, ["user_id"], items.SLIDING_HOUR)


def window_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order events per type and one-hour sliding window, including the window start and end."""
    windows = items.SLIDING_HOUR
    counts = aggregate_windows(
        ORDER_EVENTS.events(spark, data_dir), ["event_type"], windows
    )
    start = times.subtract_duration("window_end", windows.size)
    return counts.select("event_type", start.alias("window_start"), "window_end", "cnt")


def rank_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all HTTP methods by request count within each one-hour sliding window."""
    requests = WEB_REQUESTS.events(spark, data_dir).filter(all_not_null("http_method"))
    counts = aggregate_windows(requests, ["http_method"], items.SLIDING_HOUR)
    return ranking.with_rank(
        counts, ["window_end"], ranking.order_by_count_desc("http_method")
    )


def top_n_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most purchased items in each one-hour sliding window."""
    return items.hot_items(
        BEHAVIOR_EVENTS.events(spark, data_dir), behavior=items.BUY, n=5
    )


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method and minute, emitting only windows closed by a ten-second watermark."""
    return _count_closed_minutes(
        WEB_REQUESTS.event_stream(spark, data_dir), "http_method", TRAFFIC_DELAY
    )


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins per type and minute on an in-order stream, emitting only windows before the latest login."""
    return _count_closed_minutes(
        LOGIN_EVENTS.event_stream(spark, data_dir), "event_type", IN_ORDER_DELAY
    )


def late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method and one-minute sliding window in two batches. Closed windows drop late rows."""
    job = StreamJob(spark, scratch_folder(spark, "late-drop"))
    replay = StreamReplay(deliveries=2)
    requests = StreamInput(
        "requests",
        WEB_REQUESTS.timed(
            replay.stream(WEB_REQUESTS.load(spark, data_dir), order="seq")
        ),
    )
    counts = count_by_window(
        job,
        requests,
        TRAFFIC_DELAY,
        all_not_null("http_method"),
        "http_method",
        traffic.SLIDING_MINUTE,
    )
    add_counts(job, "counts", counts)
    replay.run(job)
    job.finish()
    return job.output("counts")


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top three categories by event count as each one-hour sliding window closes."""
    job = StreamJob(spark, scratch_folder(spark, "top-categories"))
    events = StreamInput("behavior", BEHAVIOR_EVENTS.event_stream(spark, data_dir))
    counts = count_by_window(
        job,
        events,
        IN_ORDER_DELAY,
        all_not_null("category_id"),
        "category_id",
        items.SLIDING_HOUR,
    )
    add_ranking(
        job,
        "rankings",
        counts,
        "category_id",
        items.TOP_N,
        partial(job.write, "rankings"),
    )
    job.finish()
    return job.output("rankings")


def keyed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first request of each burst of three or more from one client within two seconds."""
    requests = (
        WEB_REQUESTS.events(spark, data_dir)
        .filter(all_not_null("ip"))
        .select("ip", "ts", "seq")
    )
    bursts_df = bursts(ticks(requests, ["ip"]), ["ip"], "2 seconds")
    return bursts_df.filter(F.col("cnt") >= 3).select("first.seq", "ip", "ts", "cnt")


def sequence_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected typos: failed logins immediately followed by a success for the same user."""
    pattern = Pattern(logins.is_failure(), logins.is_success(), adjacent=True)
    return _find_match_endpoints(
        LOGIN_EVENTS.events(spark, data_dir), "user_id", pattern
    )


def sequence_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order creation to its first subsequent cancellation, ignoring intervening events."""
    pattern = Pattern(orders.is_create(), F.col("event_type") == "cancel")
    return _find_match_endpoints(
        ORDER_EVENTS.events(spark, data_dir), "order_id", pattern
    )


def sequence_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful login to the same user's third subsequent failure."""
    pattern = Pattern(logins.is_success(), logins.is_failure(), times=3)
    return _find_match_endpoints(
        LOGIN_EVENTS.events(spark, data_dir), "user_id", pattern
    )


def sequence_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double charges: payments followed by another for the same order in under a minute."""
    pattern = Pattern(orders.is_pay(), orders.is_pay(), within="1 minute")
    return _find_match_endpoints(
        ORDER_EVENTS.events(spark, data_dir), "order_id", pattern
    )


def sequence_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming login failure job's alert messages from pattern matches in stored logins."""
    return logins.format_alert_messages(
        logins.alerts(LOGIN_EVENTS.events(spark, data_dir))
    )


def sequence_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locked-out users: failed logins not followed by a success in under five minutes."""
    pattern = Pattern(logins.is_failure(), logins.is_success(), within="5 minutes")
    events = LOGIN_EVENTS.events(spark, data_dir).filter(all_not_null("user_id"))
    return timeouts(events, ["user_id"], pattern).select(
        "begin.seq", "user_id", "deadline"
    )


def side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unmatched payments to one table per reason and return the union of those tables."""
    routes = {
        reason: F.col("reason") == reason for reason in ("orphan", "repeat", "late")
    }
    payments = orders.unmatched_payments(ORDER_EVENTS.events(spark, data_dir))
    return write_by_route(payments, scratch_folder(spark, "refunds"), routes)


def _count_closed_minutes(events: DataFrame, key: str, delay: str) -> DataFrame:
    job = StreamJob(
        events.sparkSession, scratch_folder(events.sparkSession, "closed-minutes")
    )
    add_counts(
        job,
        "counts",
        count_by_window(
            job, StreamInput("events", events), delay, all_not_null(key), key, _MINUTES
        ),
    )
    job.catch_up()
    return job.output("counts")


def _find_match_endpoints(events: DataFrame, key: str, pattern: Pattern) -> DataFrame:
    matches_df = matches(
        events.filter(all_not_null(key)).select(key, "event_type", "ts", "seq"),
        [key],
        pattern,
    )
    endpoint_cols = alias_columns(
        first_ts=F.col("begin.ts"),
        last_seq=last_following_event()["seq"],
        last_ts=last_following_event()["ts"],
    )
    return matches_df.select("begin.seq", key, *endpoint_cols)
