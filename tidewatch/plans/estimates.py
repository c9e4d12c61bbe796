"""Approximate aggregations using mergeable sketches whose size is independent of key cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import slot_end, utc_date
from tidewatch.operators import sketches
from tidewatch.operators.ranking import order_by_count_desc, top_n
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.windows import Windows, aggregate_panes, explode_windows
from tidewatch.plans.items import SLIDING_HOUR, TOP_N, views
from tidewatch.plans.orders import payment_matches

WAIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def hot_items(
    events: DataFrame, windows: Windows = SLIDING_HOUR, n: int = TOP_N
) -> DataFrame:
    """Estimate the `n` most viewed items per window by merging per-pane sketches.

    The count error is at most `2 * sketches.FREQUENCY_ERROR_BOUND` times the window's total views, `n_views`.
    """
    # A sketch returns no items when thousands are equally rare. As a fallback, pad the result with one
    # item from each of `n` hash buckets, using its known lower bound of one view as the count.
    hash_bucket = F.pmod(F.xxhash64("item_id"), F.lit(n))
    sample_aggs = {
        f"witness_{i}": F.min(F.when(hash_bucket == i, F.col("item_id")))
        for i in range(n)
    }
    sketch = sketches.frequent_items_sketch("item_id")
    pane_summaries = aggregate_panes(
        views(events, "item_id"),
        [],
        windows,
        sketch=sketch,
        n_views=F.count("*"),
        **sample_aggs,
    )
    merged = (
        explode_windows(pane_summaries, windows)
        .groupBy("window_end")
        .agg(
            sketches.get_frequent_items(
                sketches.merge_frequent_items_sketches("sketch"), n
            ).alias("frequent"),
            F.sum("n_views").alias("n_views"),
            F.array_compact(F.array(*map(F.min, sample_aggs))).alias("witnesses"),
        )
    )
    fallback_items = F.transform(
        F.array_except("witnesses", "frequent.item"),
        lambda item: F.struct(*alias_columns(item=item, count=F.lit(1).cast("long"))),
    )
    candidates = merged.select(
        "window_end",
        "n_views",
        F.inline(F.concat("frequent", fallback_items)).alias("item_id", "est_cnt"),
    )
    top_items = top_n(
        candidates, ["window_end"], order_by_count_desc("item_id", "est_cnt"), n
    )
    return top_items.select("window_end", "rnk", "item_id", "est_cnt", "n_views")


def heavy_hitter_clients(
    requests: DataFrame, min_share: float = 0.01, window_size: str = "1 hour"
) -> DataFrame:
    """Return the IPs that sent at least `min_share` of the requests in each tumbling window.

    There are no false negatives. False positives are less than `sketches.FREQUENCY_ERROR_BOUND` below the threshold.
    """
    if not 2 * sketches.FREQUENCY_ERROR_BOUND < min_share <= 1:
        raise ValueError(
            f"the sketch resolves shares from {2 * sketches.FREQUENCY_ERROR_BOUND:.4f} to 1, got {min_share}"
        )
    max_candidates = math.ceil(1 / (min_share - sketches.FREQUENCY_ERROR_BOUND))
    by_window = requests.filter(all_not_null("ip")).groupBy(
        slot_end("ts", window_size).alias("window_end")
    )
    return (
        by_window.agg(
            *alias_columns(
                top=sketches.get_frequent_items(
                    sketches.frequent_items_sketch("ip"), max_candidates
                ),
                n_requests=F.count("*"),
            )
        )
        .select("window_end", F.inline("top").alias("ip", "est_cnt"), "n_requests")
        .filter(F.col("est_cnt") / F.col("n_requests") >= min_share)
    )


def payment_wait_quantiles(orders: DataFrame, window_size: str = "1 hour") -> DataFrame:
    """Estimate p50, p90 and p99 payment latency in seconds, per tumbling window of order creation time."""
    quantiles = F.percentile_approx(
        "wait_seconds", list(WAIT_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_window = payment_matches(orders).groupBy(
        slot_end("created_at", window_size).alias("window_end")
    )
    return by_window.agg(
        F.count("*").alias("n_paid"),
        *(quantiles[i].alias(name) for i, name in enumerate(WAIT_QUANTILES)),
    )


def daily_viewer_summaries(events: DataFrame) -> DataFrame:
    """Compute the view count and a distinct-viewer sketch per category and UTC day."""
    by_category_day = views(events, "user_id", "category_id").groupBy(
        "category_id", utc_date("ts").alias("view_date")
    )
    return by_category_day.agg(
        *alias_columns(
            n_views=F.count("*"), viewers=sketches.distinct_sketch("user_id")
        )
    )


def category_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category from `daily_viewer_summaries` output."""
    cumulative_window = Window.partitionBy("category_id").orderBy("view_date")
    estimates = alias_columns(
        est_day_users=F.hll_sketch_estimate("viewers"),
        est_total_users=F.hll_sketch_estimate(
            F.hll_union_agg("viewers").over(cumulative_window)
        ),
    )
    return summaries.select("category_id", "view_date", "n_views", *estimates)
