"""Simulate the effect of out-of-order data on a streaming job, using stored events and their arrival order, `seq`.

A streaming job's watermark is the maximum event time seen so far minus the allowed delay. A window
closes once the watermark reaches its last millisecond. These analyses advance the watermark after
every event. Spark advances it between micro-batches, so the results are an upper bound on data loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import subtract_duration, later, seconds_between
from tidewatch.operators.ranking import top_n_by_count, top_n_from_panes, diff_rankings
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.timeline import Timeline, next_value, max_before
from tidewatch.operators.windows import Windows
from tidewatch.plans import items, orders, traffic

# Watermark delays of the streaming jobs. One millisecond allows equal timestamps but no out-of-order events.
IN_ORDER_DELAY = "1 millisecond"
TRAFFIC_DELAY = "10 seconds"

DROPPED = "dropped"


def with_latest_seen(events: DataFrame) -> DataFrame:
    """Add `latest_seen`, the maximum event time among earlier arrivals. It is null for the first event."""
    return (
        Timeline.of(events, keys=(), order=("seq",))
        .scan(latest_seen=max_before(F.col("ts")))
        .rows
    )


def order_violations(events: DataFrame) -> DataFrame:
    """Return out-of-order events and their lag in seconds behind the maximum event time seen so far."""
    out_of_order = with_latest_seen(events.select("seq", "ts")).filter(
        F.col("ts") < F.col("latest_seen")
    )
    return out_of_order.select(
        "seq", "ts", seconds_between("ts", "latest_seen").alias("behind_seconds")
    )


def late_requests(
    requests: DataFrame,
    delay: str = TRAFFIC_DELAY,
    windows: Windows = traffic.SLIDING_MINUTE,
) -> DataFrame:
    """Return requests that arrived at or behind the watermark, with the number of closed windows each missed."""
    watermark = subtract_duration("latest_seen", delay)
    return (
        _client_arrivals(requests)
        .filter(F.col("ts") <= watermark)
        .select(
            "seq",
            "ip",
            "ts",
            *alias_columns(
                watermark_ts=watermark,
                windows_missed=_count_missed_windows(windows, delay),
            ),
        )
    )


def delay_sweep(
    requests: DataFrame,
    delays_ms: Sequence[int] = (1, 1_000, 10_000, 60_000, 600_000, 3_600_000),
    windows: Windows = traffic.SLIDING_MINUTE,
) -> DataFrame:
    """Count the requests that would miss some or all of their windows for each watermark delay."""
    n_windows = windows.stop("ts") - windows.start("ts")

    def build_loss_metrics(delay_ms: int) -> Column:
        n_missed = _count_missed_windows(windows, f"{delay_ms} milliseconds")
        counts = alias_columns(
            delay_ms=F.lit(delay_ms).cast("long"),
            n_requests=F.count("*"),
            partly_lost=F.count_if(n_missed.between(1, n_windows - 1)),
            wholly_lost=F.count_if(n_missed == n_windows),
            windows_missed=F.zeroifnull(F.sum(n_missed)),
        )
        return F.struct(*counts)

    sweep = _client_arrivals(requests).agg(
        F.array(*map(build_loss_metrics, delays_ms)).alias("sweep")
    )
    return sweep.select(F.inline("sweep"))


def live_hot_items(
    events: DataFrame,
    delay: str = IN_ORDER_DELAY,
    windows: Windows = items.SLIDING_HOUR,
    n: int = items.TOP_N,
) -> DataFrame:
    """Simulate a streaming job's item rankings. All events advance the watermark, regardless of behaviour."""
    arrivals = with_latest_seen(events.select("seq", "item_id", "behavior", "ts"))
    return _rank_with_watermark(
        items.views(arrivals, "item_id"), "item_id", delay, windows, n
    )


def traffic_corrections(
    requests: DataFrame,
    delay: str = TRAFFIC_DELAY,
    windows: Windows = traffic.SLIDING_MINUTE,
    n: int = traffic.TOP_N,
) -> DataFrame:
    """Return the ranks at which the batch and streaming client rankings differ, with the values from both."""
    live_rankings = _rank_with_watermark(
        _client_arrivals(requests), "ip", delay, windows, n
    )
    return diff_rankings(
        top_n_by_count(requests, "ip", windows, n), live_rankings, "ip", prefix="live_"
    )


def order_timeout_errors(
    order_events: DataFrame, within: str = orders.PAYMENT_DEADLINE
) -> DataFrame:
    """Return create events that a streaming job drops or misclassifies by ignoring out-of-order events."""
    events = order_events.filter(all_not_null(*orders.ORDER))
    is_on_time = F.col("latest_seen").isNull() | (F.col("ts") >= F.col("latest_seen"))
    creates_and_payments = with_latest_seen(events).filter(
        orders.is_create() | orders.is_pay()
    )
    timeline = Timeline.of(creates_and_payments, orders.ORDER, like=events).scan(
        paid_at=next_value(F.when(orders.is_pay(), F.col("ts"))),
        live_paid_at=next_value(F.when(orders.is_pay() & is_on_time, F.col("ts"))),
    )
    deadline = later("ts", within)
    statuses = alias_columns(
        status=orders.status(F.col("paid_at") < deadline),
        live_status=F.when(
            is_on_time, orders.status(F.col("live_paid_at") < deadline)
        ).otherwise(DROPPED),
    )
    create_events = timeline.rows.filter(orders.is_create()).select(
        "seq", "order_id", *statuses
    )
    return create_events.filter(F.col("status") != F.col("live_status"))


def _client_arrivals(requests: DataFrame) -> DataFrame:
    return with_latest_seen(
        requests.filter(all_not_null("ip")).select("seq", "ip", "ts")
    )


def _first_open_window(windows: Windows, delay: str) -> Column:
    """Return the index of the first window still open on arrival, at or after the event's own first window."""
    closed_through = later(subtract_duration("latest_seen", delay), "1 millisecond")
    return windows.start(F.greatest("ts", closed_through))


def _count_missed_windows(windows: Windows, delay: str) -> Column:
    return F.least(
        _first_open_window(windows, delay), windows.stop("ts")
    ) - windows.start("ts")


def _rank_with_watermark(
    arrivals: DataFrame, key: str, delay: str, windows: Windows, n: int
) -> DataFrame:
    open_panes = (
        arrivals.groupBy(
            key,
            *alias_columns(
                start=_first_open_window(windows, delay), stop=windows.stop("ts")
            ),
        )
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("start") < F.col("stop"))
    )
    return top_n_from_panes(open_panes, key, windows, n)
