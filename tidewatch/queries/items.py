"""Item, category and shopper analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import batch
from tidewatch.jobs.incremental import HotItemBoard, ViewCounts
from tidewatch.plans import items, shoppers
from tidewatch.session import scratch_folder
from tidewatch.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES, JSON_EVENTS


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the three most viewed items per one-hour sliding window, from raw behavior lines."""
    return batch.rank_items(
        BEHAVIOR_LINES.load(spark, data_dir), scratch_folder(spark, "hot-items")
    )


def hot_items_from_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most viewed items from a generic event table that stores the item ID in a JSON column."""
    return items.hot_items(items.views_from_json(JSON_EVENTS.load(spark, data_dir)))


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the view counts per item and one-hour sliding window."""
    return batch.count_item_views(
        BEHAVIOR_EVENTS.events(spark, data_dir), scratch_folder(spark, "item-counts")
    )


def category_window_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by views per one-hour sliding window, including their share of views."""
    return items.category_ranks(BEHAVIOR_EVENTS.events(spark, data_dir))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and one-hour sliding window."""
    return items.hot_items_per_category(BEHAVIOR_EVENTS.events(spark, data_dir))


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by distinct viewers per one-hour sliding window."""
    return items.hot_items_by_viewers(BEHAVIOR_EVENTS.events(spark, data_dir))


def top_items_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per behavior (pv, cart, fav, buy) in 24-hour windows sliding every five minutes."""
    return items.hot_items_per_behavior(BEHAVIOR_EVENTS.events(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by hour-over-hour increase in views, at five-minute intervals."""
    return items.trending_items(BEHAVIOR_EVENTS.events(spark, data_dir))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's runs of consecutive windows in the top three, with its best rank per run."""
    return items.hot_item_streaks(BEHAVIOR_EVENTS.events(spark, data_dir))


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed items with their add-to-cart and purchase counts in the same one-hour window."""
    return items.hot_item_conversion(BEHAVIOR_EVENTS.events(spark, data_dir))


def behavior_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts by behavior, along with the number of distinct users per hour."""
    return shoppers.activity_totals(BEHAVIOR_EVENTS.events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, add-to-cart, purchase funnel per category and day, with a one-hour conversion window."""
    return shoppers.purchase_funnel(BEHAVIOR_EVENTS.events(spark, data_dir))


def item_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-minute view counts from the behavior events, then incrementally merge the behavior file."""
    counts = ViewCounts(spark, scratch_folder(spark, "view-counts"))
    counts.merge(BEHAVIOR_EVENTS.events(spark, data_dir), "history")
    return counts.merge_file(BEHAVIOR_LINES.load(spark, data_dir))


def hot_items_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rankings from the behavior events, refresh them with the behavior file and return the changed rows."""
    rankings = HotItemBoard(spark, scratch_folder(spark, "board"))
    rankings.refresh(BEHAVIOR_EVENTS.events(spark, data_dir), "history")
    return rankings.refresh_file(BEHAVIOR_LINES.load(spark, data_dir))
