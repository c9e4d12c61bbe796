"""Queries on late and out-of-order events and their impact on the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans import lateness, quality
from tidewatch.sources import lines
from tidewatch.sources.tables import (
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
)


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that arrive behind a ten-second watermark, with the number of windows each misses."""
    return lateness.late_requests(WEB_REQUESTS.events(spark, data_dir))


def ascending_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login and order events that arrive out of event-time order."""
    feeds = (LOGIN_EVENTS, ORDER_EVENTS)
    return quality.union_feed_results(
        {
            feed.name: lateness.order_violations(feed.events(spark, data_dir))
            for feed in feeds
        }
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that the traffic job would drop under each of several watermark delays."""
    return lateness.delay_sweep(WEB_REQUESTS.events(spark, data_dir))


def hot_items_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item rankings a streaming job would emit when late views are dropped from closed windows."""
    events = lines.valid(lines.parse_behavior(BEHAVIOR_LINES.load(spark, data_dir)))
    return lateness.live_hot_items(events.withColumnRenamed("line_no", "seq"))


def hot_traffic_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming traffic rankings invalidated by late requests, with the corrected values."""
    return lateness.traffic_corrections(WEB_REQUESTS.events(spark, data_dir))


def order_timeouts_late_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that a streaming job would miss or incorrectly time out by dropping late events."""
    return lateness.order_timeout_errors(ORDER_EVENTS.events(spark, data_dir))
