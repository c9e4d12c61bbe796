"""Structured Streaming job definitions.

Each function registers its queries on a `StreamJob`, which the caller then runs. `delay` is the watermark
delay for a live feed: results are held back that long in event time, and events that arrive even later are
excluded from them and written to the `late` output. Input already present at startup may be in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import format_utc_timestamp
from tidewatch.operators.ranking import format_ranking_reports
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import last_following_event
from tidewatch.operators.windows import Windows
from tidewatch.plans import items, logins, orders, shoppers, traffic
from tidewatch.plans.lateness import IN_ORDER_DELAY, TRAFFIC_DELAY
from tidewatch.sources.lines import malformed, parse_access_log, parse_behavior, valid
from tidewatch.streaming.dedup import add_deduplicated_output
from tidewatch.streaming.detectors import (
    BurstDetector,
    SequenceMatchDetector,
    OutcomeDetector,
    TrailingCountDetector,
    add_detector,
)
from tidewatch.streaming.intake import StreamInput, is_end_marker
from tidewatch.streaming.job import BatchHandler, StreamJob
from tidewatch.streaming.windows import (
    add_counts,
    add_ranking,
    count_inputs_by_window,
    count_by_window,
    estimate_distinct_by_window,
)

# A traffic report's header timestamp is the last millisecond of the ten seconds after its window ends.
TRAFFIC_HEADER_DELAY = "9999 milliseconds"


def watch_items(
    job: StreamJob,
    lines: DataFrame | Mapping[str, DataFrame],
    behavior: str = items.VIEW,
    windows: Windows = items.SLIDING_HOUR,
    n: int = items.TOP_N,
    delay: str = IN_ORDER_DELAY,
    strict: bool = False,
    keep_rankings: bool = False,
) -> None:
    """Report the top `n` items per window from a stream of behaviour lines, or a union of named streams.

    Outputs: `reports`, `raw_lines`, `quarantine` and, with `keep_rankings`, the ranked rows in `rankings`.
    """

    def write_batch(rankings_df: DataFrame, batch_id: int) -> None:
        if keep_rankings:
            job.store("rankings", rankings_df, batch_id)
        job.write(
            "reports",
            format_ranking_reports(rankings_df, "item_id"),
            batch_id,
            text="report",
        )

    streams = _align_schemas(lines if isinstance(lines, Mapping) else {"lines": lines})
    sources = [
        _build_validated_input(name, stream, parse_behavior, strict, keep_raw=True)
        for name, stream in streams.items()
    ]
    counts = count_inputs_by_window(
        job, sources, delay, F.col("behavior") == behavior, "item_id", windows
    )
    add_ranking(job, "reports", counts, "item_id", n, write_batch)


def watch_traffic(
    job: StreamJob,
    lines: DataFrame,
    key: str = "ip",
    windows: Windows = traffic.SLIDING_MINUTE,
    n: int = traffic.TOP_N,
    delay: str = TRAFFIC_DELAY,
    strict: bool = False,
    noon_as_midnight: bool = False,
) -> None:
    """Report the top `n` values of `key` (client IP by default) in access logs. Outputs: `reports`, `quarantine`."""

    def write_batch(rankings_df: DataFrame, batch_id: int) -> None:
        job.write(
            "reports",
            format_ranking_reports(rankings_df, key, TRAFFIC_HEADER_DELAY),
            batch_id,
            text="report",
        )

    log_input = _build_validated_input(
        "log",
        lines,
        partial(parse_access_log, noon_as_midnight=noon_as_midnight),
        strict,
    )
    add_ranking(
        job,
        "reports",
        count_by_window(job, log_input, delay, all_not_null(key), key, windows),
        key,
        n,
        write_batch,
    )


def watch_login_bursts(
    job: StreamJob,
    login_events: DataFrame,
    horizon: str = logins.BURST_HORIZON,
    min_events: int = logins.BURST_MIN_EVENTS,
    event_type: str | None = None,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Emit one alert per login burst when the burst closes. Output: `alerts`."""

    def write_batch(bursts_df: DataFrame, batch_id: int) -> None:
        job.write(
            "alerts",
            logins.format_burst_alerts(logins.summarize_bursts(bursts_df, min_events)),
            batch_id,
            text="alert",
        )

    events = job.watermarked(
        StreamInput("attempts", login_events),
        delay,
        logins.is_burst_eligible(event_type),
    )
    add_detector(
        job, "bursts", events, BurstDetector(logins.USER_KEYS, horizon), write_batch
    )


def watch_failure_sequences(
    job: StreamJob,
    login_events: DataFrame,
    repeats: int = logins.ALERT_REPEATS,
    within: str = logins.ALERT_WITHIN,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Emit one alert per sequence of rapid login failures. Output: `alerts`."""

    def write_batch(matches_df: DataFrame, batch_id: int) -> None:
        job.write(
            "alerts", logins.format_alert_messages(matches_df), batch_id, text="alert"
        )

    _detect_failure_sequences(job, login_events, repeats, within, delay, write_batch)


def watch_orders(
    job: StreamJob,
    order_events: DataFrame,
    within: str = orders.PAYMENT_DEADLINE,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Report each created order when it is paid or times out. Outputs: `successes`, `timeouts`.

    Timeouts are persisted regardless of the sink, and their console output includes the deadline.
    """

    def write_batch(attempts_df: DataFrame, batch_id: int) -> None:
        results_df = orders.with_result_text(orders.outcomes(attempts_df))
        routes = orders.status_routes()
        job.write(
            "successes",
            results_df.filter(routes["successes"]),
            batch_id,
            text="result_text",
        )
        timeout_message = F.concat_ws(
            " at ", "result_text", format_utc_timestamp("deadline")
        )
        job.write(
            "timeouts",
            results_df.filter(routes["timeouts"]),
            batch_id,
            text=timeout_message,
            keep=True,
        )

    _detect_order_outcomes(job, order_events, within, delay, write_batch)


def watch_alerts(
    job: StreamJob,
    login_events: DataFrame,
    order_events: DataFrame,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Write login failure sequences and order timeouts to the `alerts` output, partitioned by `kind`."""

    def write_login_alerts(matches_df: DataFrame, batch_id: int) -> None:
        alerts_df = matches_df.select(
            "begin.seq",
            *alias_columns(
                subject_id=F.col("user_id"), alert_ts=last_following_event()["ts"]
            ),
        )
        job.write("alerts/kind=login_failures", alerts_df, batch_id)

    def write_order_alerts(attempts_df: DataFrame, batch_id: int) -> None:
        expired_df = attempts_df.filter(~F.col("matched"))
        alerts_df = expired_df.select(
            "begin.seq",
            *alias_columns(subject_id=F.col("order_id"), alert_ts=F.col("deadline")),
        )
        job.write("alerts/kind=order_timeout", alerts_df, batch_id)

    _detect_failure_sequences(
        job,
        login_events,
        logins.ALERT_REPEATS,
        logins.ALERT_WITHIN,
        delay,
        write_login_alerts,
    )
    _detect_order_outcomes(
        job, order_events, orders.PAYMENT_DEADLINE, delay, write_order_alerts
    )


def watch_carts(
    job: StreamJob,
    events: DataFrame,
    within: str = shoppers.CART_DEADLINE,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Report each item added to a cart when it is purchased or times out. Outputs: `successes`, `timeouts`."""

    def write_batch(attempts_df: DataFrame, batch_id: int) -> None:
        for name, condition in orders.status_routes().items():
            job.write(
                name, shoppers.cart_outcomes(attempts_df).filter(condition), batch_id
            )

    pattern = shoppers.cart_pattern(within)
    steps_df = shoppers.with_funnel_order(
        events.select(*shoppers.CART_KEYS, "behavior", "ts")
    )
    watermarked_df = job.watermarked(
        StreamInput("cart_steps", steps_df),
        delay,
        all_not_null(*shoppers.CART_KEYS) & pattern.concerns(),
    )
    add_detector(
        job,
        "carts",
        watermarked_df,
        OutcomeDetector(shoppers.CART_KEYS, pattern),
        write_batch,
    )


def watch_sessions(
    job: StreamJob,
    events: DataFrame,
    gap: str = shoppers.SESSION_GAP,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Write each user session once it has closed. Output: `sessions`."""
    sessions_df = shoppers.sessions(
        job.watermarked(
            StreamInput("activity", events), delay, all_not_null("user_id")
        ),
        gap,
    )
    job.append("sessions", sessions_df.filter(~is_end_marker("first_ts")))


def watch_visitors(
    job: StreamJob,
    events: DataFrame,
    windows: Windows = items.SLIDING_HOUR,
    delay: str = IN_ORDER_DELAY,
) -> None:
    """Write the view count and approximate distinct viewer count per window. Output: `visitors`."""
    is_view = (F.col("behavior") == items.VIEW) & all_not_null("user_id")
    estimates_df = estimate_distinct_by_window(
        job, StreamInput("views", events), delay, is_view, "user_id", windows
    )
    closed_windows_df = estimates_df.filter(~is_end_marker("window_end"))
    job.append(
        "visitors",
        closed_windows_df.withColumnsRenamed(
            {"cnt": "n_views", "members": "est_users"}
        ),
    )


def watch_client_rates(
    job: StreamJob,
    requests: DataFrame,
    windows: Windows = traffic.SLIDING_MINUTE,
    delay: str = TRAFFIC_DELAY,
) -> None:
    """Write the request count per client IP and window. Output: `counts`."""
    counts = count_by_window(
        job, StreamInput("requests", requests), delay, all_not_null("ip"), "ip", windows
    )
    add_counts(job, "counts", counts)


def watch_failed_login_traffic(
    job: StreamJob,
    login_events: DataFrame,
    requests: DataFrame,
    within: str = "60 seconds",
    delay: str = TRAFFIC_DELAY,
) -> None:
    """Enrich each failed login with its IP's request count over the preceding `within` interval. Output: `logins`.

    A login is emitted only after the watermarks of both streams have passed it.
    """

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        traffic_columns = alias_columns(
            n_requests=F.col("cnt"), last_request_ts=F.col("last_ts")
        )
        job.write(
            "logins",
            counts_df.select("seq", "user_id", "ip", "ts", *traffic_columns),
            batch_id,
        )

    failures_df = job.watermarked(
        StreamInput("failures", login_events),
        delay,
        logins.is_failure() & all_not_null("ip"),
    )
    traffic_df = job.watermarked(
        StreamInput("traffic", requests.select("ip", "ts")), delay, all_not_null("ip")
    )
    combined_df = failures_df.drop("event_type").unionByName(
        traffic_df, allowMissingColumns=True
    )
    add_detector(
        job, "logins", combined_df, TrailingCountDetector(["ip"], within), write_batch
    )


def deduplicate_logins(job: StreamJob, login_events: DataFrame) -> None:
    """Deduplicate login events, ignoring `seq`, no matter how late the duplicates arrive. Output: `logins`."""
    add_deduplicated_output(
        job,
        "logins",
        login_events.filter(all_not_null("user_id")).select(
            "user_id", "ip", "event_type", "ts"
        ),
    )


def _build_validated_input(
    name: str,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    strict: bool,
    keep_raw: bool = False,
) -> StreamInput:
    """Build an input of valid parsed events. Malformed lines go to `quarantine`, or fail the job if `strict`."""
    side_outputs = {} if strict else {"quarantine": malformed}
    if keep_raw:
        side_outputs["raw_lines"] = lambda parsed_df: parsed_df.select(*lines.columns)
    return StreamInput(name, parse(lines), partial(valid, strict=strict), side_outputs)


def _align_schemas(streams: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add missing columns to each stream as nulls so that all streams can be written to the same table."""
    column_types = {
        field.name: field.dataType
        for stream in streams.values()
        for field in stream.schema
    }
    null_columns = {
        name: F.lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    }
    return {
        source: stream.select(
            *(
                name if name in stream.columns else null_columns[name]
                for name in column_types
            )
        )
        for source, stream in streams.items()
    }


def _detect_failure_sequences(
    job: StreamJob,
    login_events: DataFrame,
    repeats: int,
    within: str,
    delay: str,
    batch_handler: BatchHandler,
) -> None:
    events = job.watermarked(
        StreamInput("logins", login_events), delay, all_not_null(*logins.USER_KEYS)
    )
    add_detector(
        job,
        "failures",
        events,
        SequenceMatchDetector(logins.USER_KEYS, logins.alert_pattern(repeats, within)),
        batch_handler,
    )


def _detect_order_outcomes(
    job: StreamJob,
    order_events: DataFrame,
    within: str,
    delay: str,
    batch_handler: BatchHandler,
) -> None:
    pattern = orders.payment_pattern(within)
    events = job.watermarked(
        StreamInput("orders", order_events),
        delay,
        all_not_null(*orders.ORDER) & pattern.concerns(),
    )
    add_detector(
        job, "orders", events, OutcomeDetector(orders.ORDER, pattern), batch_handler
    )
