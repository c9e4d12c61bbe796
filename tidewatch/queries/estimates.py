"""Approximate queries based on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import batch
from tidewatch.plans import estimates
from tidewatch.session import scratch_folder
from tidewatch.sources.tables import BEHAVIOR_EVENTS, ORDER_EVENTS, WEB_REQUESTS


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three most viewed items per one-hour sliding window using fixed-size sketches."""
    return estimates.hot_items(BEHAVIOR_EVENTS.events(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category from stored daily sketches."""
    daily_sketches = batch.summarize_viewers(
        BEHAVIOR_EVENTS.events(spark, data_dir), scratch_folder(spark, "viewers")
    )
    return estimates.category_reach(daily_sketches)


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs with at least 1% of an hour's requests, without counting every IP."""
    return estimates.heavy_hitter_clients(WEB_REQUESTS.events(spark, data_dir))


def approx_payment_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail quantiles of payment wait time."""
    return estimates.payment_wait_quantiles(ORDER_EVENTS.events(spark, data_dir))
