"""Popularity metrics and rankings for items and categories.

The input is behaviour events with `user_id`, `item_id`, `category_id`, `behavior` and `ts`. Events are
not deduplicated, behaviours are matched exactly, and each analysis excludes events with a null in an
ID column it groups by. Rankings break ties by ascending ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.fields import extract_json_integer
from tidewatch.functions.times import later, duration_to_micros
from tidewatch.operators.ranking import (
    order_by_count_desc,
    top_n_by_count,
    with_rank,
    top_n_per_window,
)
from tidewatch.operators.rows import (
    alias_columns,
    all_not_null,
    with_columns_evaluated_once,
)
from tidewatch.operators.windows import (
    Windows,
    count_distinct_by_range,
    aggregate_panes,
    accumulate_window_ranges,
    sum_events_by_range,
    aggregate_windows,
    with_run_id,
)

# Known values of the `behavior` column.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

SLIDING_HOUR = Windows("1 hour", "5 minutes")
SLIDING_DAY = Windows("24 hours", "5 minutes")
TOP_N = 3


def views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views with no nulls in `required_cols`."""
    return events.filter((F.col("behavior") == VIEW) & all_not_null(*required_cols))


def views_from_json(
    events: DataFrame, event_type: str = "view", json_key: str = "k"
) -> DataFrame:
    """Extract page views from a generic event table that stores the item ID in the JSON column `props`."""
    view_events = events.filter(
        (F.col("event_type") == event_type) & all_not_null("ts")
    )
    parsed = with_columns_evaluated_once(
        view_events, item_id=extract_json_integer(F.col("props"), json_key)
    )
    return parsed.select("item_id", F.lit(VIEW).alias("behavior"), "ts")


def hot_items(
    events: DataFrame,
    behavior: str = VIEW,
    windows: Windows = SLIDING_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` items per window by event count for the given behaviour."""
    return top_n_by_count(
        events.filter(F.col("behavior") == behavior), "item_id", windows, n
    )


def item_window_counts(events: DataFrame, windows: Windows = SLIDING_HOUR) -> DataFrame:
    """Count views per item and window, omitting windows in which the item has no views."""
    return aggregate_windows(views(events, "item_id"), ["item_id"], windows)


def hot_items_per_category(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the `n` most viewed items per category and window, using the category recorded on each view."""
    return top_n_by_count(
        views(events, "item_id"), "item_id", windows, n, groups=["category_id"]
    )


def hot_items_per_behavior(
    events: DataFrame,
    behaviors: Sequence[str] = (VIEW, CART, FAVOURITE, BUY),
    windows: Windows = SLIDING_DAY,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` items per behaviour and window."""
    filtered_events = events.filter(F.col("behavior").isin(*behaviors))
    return top_n_by_count(filtered_events, "item_id", windows, n, groups=["behavior"])


def hot_items_by_viewers(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` items per window by exact distinct viewer count, which page reloads cannot inflate."""
    counts = count_distinct_by_range(
        views(events, "item_id", "user_id"), ["item_id"], "user_id", windows
    )
    top_items = top_n_per_window(
        counts, windows, order_by_count_desc("item_id", "members"), n
    )
    return top_items.select(
        "window_end", "rnk", "item_id", F.col("members").alias("viewers"), "cnt"
    )


def hot_item_conversion(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per window with add-to-cart counts, purchase counts and purchases per view."""
    behavior = F.col("behavior")
    counts = sum_events_by_range(
        events.filter(behavior.isin(VIEW, CART, BUY) & all_not_null("item_id")),
        ["item_id"],
        windows,
        cnt=F.count_if(behavior == VIEW),
        n_carts=F.count_if(behavior == CART),
        n_buys=F.count_if(behavior == BUY),
    )
    top_items = top_n_per_window(counts, windows, order_by_count_desc("item_id"), n)
    buy_rate = F.col("n_buys") / F.col("cnt")
    return top_items.select(
        "window_end",
        "rnk",
        "item_id",
        "cnt",
        "n_carts",
        "n_buys",
        buy_rate.alias("buy_rate"),
    )


def trending_items(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` items by increase in views over the window that ends where the current one starts."""
    if duration_to_micros(windows.size) % duration_to_micros(windows.slide):
        raise ValueError(
            f"comparing windows back to back needs a size that the slide divides, got {windows}"
        )
    cnt = F.col("cnt")
    counts = accumulate_window_ranges(
        aggregate_panes(
            views(events, "item_id"), ["item_id"], windows, cnt=F.count("*")
        ),
        ["item_id"],
        (F.col("start"), {"cnt": cnt}),
        (F.col("stop"), {"cnt": -cnt, "prev_cnt": cnt}),
        (F.col("stop") + windows.overlap, {"prev_cnt": -cnt}),
    )
    positive_gains = counts.withColumn("gain", cnt - F.col("prev_cnt")).filter(
        F.col("gain") > 0
    )
    top_items = top_n_per_window(
        positive_gains, windows, order_by_count_desc("item_id", "gain"), n
    )
    return top_items.select("window_end", "rnk", "item_id", "cnt", "prev_cnt", "gain")


def hot_item_streaks(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return each item's runs of consecutive windows in the top `n` by views, with best rank and peak count."""
    rankings = hot_items(events, VIEW, windows, n)
    intervals = rankings.withColumns(
        {"start": F.col("window_end"), "stop": later("window_end", windows.slide)}
    )
    agg_exprs = alias_columns(
        first_window_end=F.min("window_end"),
        last_window_end=F.max("window_end"),
        n_windows=F.count("*"),
        best_rnk=F.min("rnk"),
        peak_cnt=F.max("cnt"),
    )
    return (
        with_run_id(intervals, ["item_id"])
        .groupBy("item_id", "run")
        .agg(*agg_exprs)
        .drop("run")
    )


def category_ranks(events: DataFrame, windows: Windows = SLIDING_HOUR) -> DataFrame:
    """Rank all categories in each window by view count and compute their share of the window's views."""
    counts = aggregate_windows(views(events, "category_id"), ["category_id"], windows)
    share = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("window_end"))
    ranks = with_rank(counts, ["window_end"], order_by_count_desc("category_id"))
    return ranks.select(
        "window_end", "category_id", "rnk", "cnt", share.alias("view_share")
    )
