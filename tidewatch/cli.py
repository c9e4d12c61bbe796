"""Command-line interface. Run `python -m tidewatch <command> --help` for each job's usage."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidewatch import session
from tidewatch.functions.times import duration_to_micros
from tidewatch.jobs import batch, incremental, ingest, live
from tidewatch.operators.windows import Windows
from tidewatch.plans import items, logins, orders, quality, shoppers, traffic
from tidewatch.plans.lateness import IN_ORDER_DELAY, TRAFFIC_DELAY
from tidewatch.queries.catalog import QUERIES
from tidewatch.sources import lines
from tidewatch.sources.outputs import store
from tidewatch.sources.tables import (
    ACCESS_LOG_LINES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
    Feed,
    Table,
)
from tidewatch.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    open_topic,
    records_to_lines,
)
from tidewatch.streaming.intake import Ranges
from tidewatch.streaming.job import FILES, SINKS, StreamJob
from tidewatch.streaming.monitoring import lag_report


class Option(NamedTuple):
    name: str
    settings: dict[str, Any]


def option(name: str, description: str, **settings: Any) -> Option:
    default_suffix = (
        "" if settings.get("default") is None else " (default: %(default)s)"
    )
    return Option(name, {"help": description + default_suffix, **settings})


def duration(text: str) -> str:
    duration_to_micros(text)
    return text


def positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def make_window_options(windows: Windows) -> list[Option]:
    return [
        option("--size", "length of a window", type=duration, default=windows.size),
        option(
            "--slide", "time between two windows", type=duration, default=windows.slide
        ),
    ]


def make_within_option(default: str) -> Option:
    return option(
        "--within", "time bound, itself excluded", type=duration, default=default
    )


def make_delay_option(default: str = IN_ORDER_DELAY) -> Option:
    return option(
        "--delay",
        "allowed disorder; later events go to the output late",
        type=duration,
        default=default,
    )


SOURCE_OPTION = option("source", "input file or folder")
DATA_DIR_OPTION = option("data_dir", "folder that holds each table as <name>.parquet")
OUTPUT_OPTION = option("output", "folder for the job's tables")
FORMAT_OPTION = option(
    "--format",
    "plain text, or Parquet with line_no and line",
    choices=("text", "parquet"),
    default="text",
)
STRICT_OPTION = option(
    "--strict",
    "fail on a malformed line instead of quarantining it",
    action="store_true",
)
NOON_AS_MIDNIGHT_OPTION = option(
    "--noon-as-midnight",
    "read hour 12 as hour 0, as a 12-hour parser does",
    action="store_true",
)
TOP_N_OPTION = option(
    "--top", "places in a ranking", type=positive, default=items.TOP_N
)
BROKER_OPTION = option("broker", "kafka://host:port, or a folder of records")
TOPIC_OPTIONS = [
    option("--topic", "name of the topic", default=DEFAULT_TOPIC),
    option(
        "--kafka-option",
        "passed to the Kafka connector",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
    ),
]
ITEM_RANKING_OPTIONS = [
    option("--behavior", "behaviour to count", default=items.VIEW),
    *make_window_options(items.SLIDING_HOUR),
    TOP_N_OPTION,
]
TRAFFIC_RANKING_OPTIONS = [
    option(
        "--key",
        "what to rank",
        choices=("ip", "url", "user_id", "method"),
        default="ip",
    ),
    *make_window_options(traffic.SLIDING_MINUTE),
    TOP_N_OPTION,
]
LOGIN_BURST_OPTIONS = [
    option(
        "--horizon",
        "how long a burst lasts",
        type=duration,
        default=logins.BURST_HORIZON,
    ),
    option(
        "--min-events",
        "least size of a burst",
        type=positive,
        default=logins.BURST_MIN_EVENTS,
    ),
    option("--event-type", "count only events of this type"),
]
LOGIN_FAILURE_OPTIONS = [
    option(
        "--repeats",
        "failures after the first",
        type=positive,
        default=logins.ALERT_REPEATS,
    ),
    make_within_option(logins.ALERT_WITHIN),
]
STREAM_OPTIONS = [
    option(
        "output",
        "folder for the job's outputs and checkpoints; give the same one to resume",
    ),
    option("--sink", "where results go", choices=SINKS, default=FILES),
    option(
        "--run",
        "follow the input, catch up with it and stop, or finish: take it as complete and close everything",
        choices=("follow", "catch-up", "finish"),
        default="follow",
    ),
    option(
        "--interval",
        "time between micro-batches when following",
        type=duration,
        default="5 seconds",
    ),
    option(
        "--batch-limit",
        "most files, or Kafka records, read in one micro-batch",
        type=positive,
    ),
    option(
        "--range-events",
        "most events of a backlog that enter the state at once",
        type=positive,
    ),
    option(
        "--lag-report",
        "print the watermark, late events and pending state as the job goes",
        action="store_true",
    ),
]

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: list[tuple[Command, Sequence[Option]]] = []


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


def stream_command(
    *options: Option,
) -> Callable[[Callable[[StreamJob, Namespace], None]], Command]:
    """Register a subcommand that configures a streaming job with the decorated function, then runs it."""

    def register(configure_job: Callable[[StreamJob, Namespace], None]) -> Command:
        @wraps(configure_job)
        def run(spark: SparkSession, args: Namespace) -> None:
            job = StreamJob(
                spark,
                args.output,
                args.sink,
                args.lag_report,
                Ranges(args.range_events),
            )
            configure_job(job, args)
            if args.lag_report:
                job.on_progress = lambda: lag_report(spark, {args.command: job}).show(
                    truncate=False
                )
            if args.run == "follow":
                job.follow(args.interval)
            elif args.run == "finish":
                job.finish()
            else:
                job.catch_up()

        return command(*options, *STREAM_OPTIONS)(run)

    return register


@command(
    SOURCE_OPTION, OUTPUT_OPTION, FORMAT_OPTION, *ITEM_RANKING_OPTIONS, STRICT_OPTION
)
def hot_items(spark: SparkSession, args: Namespace) -> None:
    """Rank items per sliding window from a batch of behaviour files."""
    lines_df = _lines(spark, args, BEHAVIOR_LINES)
    batch.rank_items(
        lines_df,
        args.output,
        args.behavior,
        _windows_from_args(args),
        args.top,
        args.strict,
    )


@command(
    SOURCE_OPTION,
    OUTPUT_OPTION,
    FORMAT_OPTION,
    *TRAFFIC_RANKING_OPTIONS,
    STRICT_OPTION,
    NOON_AS_MIDNIGHT_OPTION,
)
def hot_traffic(spark: SparkSession, args: Namespace) -> None:
    """Rank clients or pages per sliding window from a batch of access logs."""
    lines_df = _lines(spark, args, ACCESS_LOG_LINES)
    batch.rank_traffic(
        lines_df,
        args.output,
        args.key,
        _windows_from_args(args),
        args.top,
        args.strict,
        args.noon_as_midnight,
    )


@command(SOURCE_OPTION, OUTPUT_OPTION, *LOGIN_BURST_OPTIONS)
def login_bursts(spark: SparkSession, args: Namespace) -> None:
    """Detect bursts in stored login events."""
    events = _events(spark, args, LOGIN_EVENTS)
    batch.find_login_bursts(
        events, args.output, args.horizon, args.min_events, args.event_type
    )


@command(SOURCE_OPTION, OUTPUT_OPTION, *LOGIN_FAILURE_OPTIONS)
def login_failures(spark: SparkSession, args: Namespace) -> None:
    """Detect sequences of rapid failures in stored login events."""
    batch.find_failure_sequences(
        _events(spark, args, LOGIN_EVENTS), args.output, args.repeats, args.within
    )


@command(SOURCE_OPTION, OUTPUT_OPTION, make_within_option(orders.PAYMENT_DEADLINE))
def order_timeouts(spark: SparkSession, args: Namespace) -> None:
    """Classify stored orders as paid on time or timed out."""
    batch.classify_order_outcomes(
        _events(spark, args, ORDER_EVENTS), args.output, args.within
    )


@command(SOURCE_OPTION, OUTPUT_OPTION, FORMAT_OPTION, STRICT_OPTION)
def parse_behavior(spark: SparkSession, args: Namespace) -> None:
    """Parse behaviour lines into a typed table."""
    ingest.load_behavior_lines(
        _lines(spark, args, BEHAVIOR_LINES), args.output, args.strict
    )


@command(
    SOURCE_OPTION, OUTPUT_OPTION, FORMAT_OPTION, STRICT_OPTION, NOON_AS_MIDNIGHT_OPTION
)
def parse_access_log(spark: SparkSession, args: Namespace) -> None:
    """Parse access log lines into a typed table."""
    ingest.load_access_log(
        _lines(spark, args, ACCESS_LOG_LINES),
        args.output,
        args.strict,
        args.noon_as_midnight,
    )


@command(
    option("source", "Parquet with line_no and line"),
    OUTPUT_OPTION,
    option(
        "--followers",
        "later lines that each is compared with",
        type=positive,
        default=quality.LOOKAHEAD_LINES,
    ),
    option(
        "--delay",
        "disorder that the traffic job allows",
        type=duration,
        default=TRAFFIC_DELAY,
    ),
)
def guard_access_log(spark: SparkSession, args: Namespace) -> None:
    """Quarantine log lines that are malformed or timestamped ahead of subsequent lines."""
    ingest.guard_access_log(
        ACCESS_LOG_LINES.read(spark, args.source),
        args.output,
        args.followers,
        args.delay,
    )


@command(DATA_DIR_OPTION, OUTPUT_OPTION)
def load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load the four typed feeds into event-time tables and print their load metrics."""
    ingest.load_feeds(spark, args.data_dir, args.output).show(truncate=False)


@command(SOURCE_OPTION, OUTPUT_OPTION, FORMAT_OPTION)
def merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge a behaviour file into the stored five-minute view counts."""
    incremental.ViewCounts(spark, args.output).merge_file(
        _lines(spark, args, BEHAVIOR_LINES)
    )


@command(SOURCE_OPTION, OUTPUT_OPTION, FORMAT_OPTION)
def refresh_board(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored hot item rankings from a behaviour file."""
    incremental.HotItemBoard(spark, args.output).refresh_file(
        _lines(spark, args, BEHAVIOR_LINES)
    )


@command(SOURCE_OPTION, BROKER_OPTION, *TOPIC_OPTIONS, FORMAT_OPTION)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every line of the input files to a topic."""
    _topic_from_args(args).publish(_lines(spark, args, BEHAVIOR_LINES))


@stream_command(
    option(
        "broker",
        "kafka://host:port, or a folder of records; may be left out with --files",
        nargs="?",
    ),
    *TOPIC_OPTIONS,
    option(
        "--files",
        "growing folder of behaviour text files, read beside the topic or in its place",
    ),
    *ITEM_RANKING_OPTIONS,
    make_delay_option(),
    STRICT_OPTION,
    option("--keep-rankings", "also store the places as rows", action="store_true"),
)
def watch_items(job: StreamJob, args: Namespace) -> None:
    """Report hot items from a topic, text files or both as each window closes."""
    streams = {}
    if args.broker:
        streams["topic"] = records_to_lines(
            _topic_from_args(args).stream(job.spark, args.batch_limit)
        )
    if args.files:
        streams["files"] = lines.stream_text(job.spark, args.files, args.batch_limit)
    if not streams:
        raise SystemExit("watch-items needs a broker, --files or both")
    live.watch_items(
        job,
        streams,
        args.behavior,
        _windows_from_args(args),
        args.top,
        args.delay,
        args.strict,
        args.keep_rankings,
    )


@stream_command(
    SOURCE_OPTION,
    FORMAT_OPTION,
    *TRAFFIC_RANKING_OPTIONS,
    make_delay_option(TRAFFIC_DELAY),
    STRICT_OPTION,
    NOON_AS_MIDNIGHT_OPTION,
)
def watch_traffic(job: StreamJob, args: Namespace) -> None:
    """Report the busiest clients or pages in the access log stream as each window closes."""
    read_stream = (
        lines.stream_text if args.format == "text" else ACCESS_LOG_LINES.stream
    )
    lines_df = read_stream(job.spark, args.source, args.batch_limit)
    live.watch_traffic(
        job,
        lines_df,
        args.key,
        _windows_from_args(args),
        args.top,
        args.delay,
        args.strict,
        args.noon_as_midnight,
    )


@stream_command(SOURCE_OPTION, *LOGIN_BURST_OPTIONS, make_delay_option())
def watch_login_bursts(job: StreamJob, args: Namespace) -> None:
    """Alert on bursts in the login stream."""
    events = _read_event_stream(job, args, LOGIN_EVENTS)
    live.watch_login_bursts(
        job, events, args.horizon, args.min_events, args.event_type, args.delay
    )


@stream_command(SOURCE_OPTION, *LOGIN_FAILURE_OPTIONS, make_delay_option())
def watch_login_failures(job: StreamJob, args: Namespace) -> None:
    """Alert on sequences of rapid failures in the login stream."""
    live.watch_failure_sequences(
        job,
        _read_event_stream(job, args, LOGIN_EVENTS),
        args.repeats,
        args.within,
        args.delay,
    )


@stream_command(
    SOURCE_OPTION, make_within_option(orders.PAYMENT_DEADLINE), make_delay_option()
)
def watch_orders(job: StreamJob, args: Namespace) -> None:
    """Report each order in the order stream as paid or timed out."""
    live.watch_orders(
        job, _read_event_stream(job, args, ORDER_EVENTS), args.within, args.delay
    )


@stream_command(
    option("logins", "login events"),
    option("orders", "order events"),
    make_delay_option(),
)
def watch_alerts(job: StreamJob, args: Namespace) -> None:
    """Combine login failure sequences and order timeouts into one alert table."""
    streams = _read_event_stream(
        job, args, LOGIN_EVENTS, args.logins
    ), _read_event_stream(job, args, ORDER_EVENTS, args.orders)
    live.watch_alerts(job, *streams, args.delay)


@stream_command(
    SOURCE_OPTION, make_within_option(shoppers.CART_DEADLINE), make_delay_option()
)
def watch_carts(job: StreamJob, args: Namespace) -> None:
    """Report each cart in the behaviour stream as purchased or abandoned."""
    live.watch_carts(
        job, _read_event_stream(job, args, BEHAVIOR_EVENTS), args.within, args.delay
    )


@stream_command(
    SOURCE_OPTION,
    option(
        "--gap", "pause that ends a visit", type=duration, default=shoppers.SESSION_GAP
    ),
    make_delay_option(),
)
def watch_sessions(job: StreamJob, args: Namespace) -> None:
    """Group the behaviour stream into sessions."""
    live.watch_sessions(
        job, _read_event_stream(job, args, BEHAVIOR_EVENTS), args.gap, args.delay
    )


@stream_command(
    SOURCE_OPTION, *make_window_options(items.SLIDING_HOUR), make_delay_option()
)
def watch_visitors(job: StreamJob, args: Namespace) -> None:
    """Estimate distinct viewers per window in the behaviour stream."""
    live.watch_visitors(
        job,
        _read_event_stream(job, args, BEHAVIOR_EVENTS),
        _windows_from_args(args),
        args.delay,
    )


@stream_command(
    SOURCE_OPTION,
    *make_window_options(traffic.SLIDING_MINUTE),
    make_delay_option(TRAFFIC_DELAY),
)
def watch_client_rates(job: StreamJob, args: Namespace) -> None:
    """Write request counts per client and window from the request stream."""
    live.watch_client_rates(
        job,
        _read_event_stream(job, args, WEB_REQUESTS),
        _windows_from_args(args),
        args.delay,
    )


@stream_command(
    option("logins", "login events"),
    option("requests", "web requests"),
    make_delay_option(TRAFFIC_DELAY),
)
def watch_login_traffic(job: StreamJob, args: Namespace) -> None:
    """Enrich each failed login with requests from the same IP address in the preceding minute."""
    streams = _read_event_stream(
        job, args, LOGIN_EVENTS, args.logins
    ), _read_event_stream(job, args, WEB_REQUESTS, args.requests)
    live.watch_failed_login_traffic(job, *streams, delay=args.delay)


@stream_command(SOURCE_OPTION)
def dedup_logins(job: StreamJob, args: Namespace) -> None:
    """Deduplicate redelivered events in the login stream."""
    live.deduplicate_logins(job, _read_event_stream(job, args, LOGIN_EVENTS))


@stream_command(BROKER_OPTION, *TOPIC_OPTIONS)
def archive_topic(job: StreamJob, args: Namespace) -> None:
    """Archive every record of a topic exactly once."""
    ingest.archive_topic(
        job, _topic_from_args(args).stream(job.spark, args.batch_limit)
    )


@stream_command(SOURCE_OPTION)
def keep_board(job: StreamJob, args: Namespace) -> None:
    """Maintain a table of hot items from the behaviour stream, with no cutoff for late views."""
    incremental.keep_hot_item_board(job, _read_event_stream(job, args, BEHAVIOR_EVENTS))


@stream_command(SOURCE_OPTION)
def keep_order_states(job: StreamJob, args: Namespace) -> None:
    """Maintain a table of current order states from the order stream."""
    incremental.keep_order_states(job, _read_event_stream(job, args, ORDER_EVENTS))


@command(
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    DATA_DIR_OPTION,
    option(
        "--output",
        "store the whole result in this folder; without it, a preview is printed",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        store(result_df, args.output, args.name)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidewatch", description="Event-time analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for name, settings in options:
            subparser.add_argument(name, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = session.create_session_builder(f"tidewatch {args.command}").getOrCreate()
    for key, value in session.get_local_settings(spark).items():
        spark.conf.set(key, value)
    args.handler(spark, args)


def _windows_from_args(args: Namespace) -> Windows:
    return Windows(args.size, args.slide)


def _topic_from_args(args: Namespace) -> FolderTopic | KafkaTopic:
    return open_topic(args.broker, args.topic, dict(args.kafka_option or ()))


def _lines(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return (
        lines.read_text(spark, args.source)
        if args.format == "text"
        else table.read(spark, args.source)
    )


def _events(spark: SparkSession, args: Namespace, feed: Feed) -> DataFrame:
    return feed.timed(feed.read(spark, args.source))


def _read_event_stream(
    job: StreamJob, args: Namespace, feed: Feed, path: str | None = None
) -> DataFrame:
    return feed.timed(feed.stream(job.spark, path or args.source, args.batch_limit))
