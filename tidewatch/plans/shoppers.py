"""Shopper activity, conversion funnels and sessionization. The input is behaviour events, as in `items`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later, duration_to_micros, slot_end, utc_date
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import Pattern, first_following_event
from tidewatch.operators.timeline import Timeline, next_value
from tidewatch.plans.items import BUY, CART, FAVOURITE, VIEW
from tidewatch.plans.orders import status

CART_KEYS = ("user_id", "item_id")
CART_DEADLINE = "15 minutes"
SESSION_GAP = "30 minutes"

# Behaviour events have no arrival order, so ties within the same second are broken by funnel stage.
_FUNNEL_STAGES = (VIEW, CART, BUY)


def activity_totals(events: DataFrame, window_size: str = "1 hour") -> DataFrame:
    """Count distinct users and events of each behaviour per tumbling window."""
    behavior_by_column = {
        "n_views": VIEW,
        "n_carts": CART,
        "n_favs": FAVOURITE,
        "n_buys": BUY,
    }
    behavior = F.col("behavior")
    return events.groupBy(slot_end("ts", window_size).alias("window_end")).agg(
        *(
            F.count_if(behavior == value).alias(name)
            for name, value in behavior_by_column.items()
        ),
        F.count_if(
            behavior.isNull() | ~behavior.isin(*behavior_by_column.values())
        ).alias("n_other"),
        F.count_distinct("user_id").alias("n_users"),
    )


def with_funnel_order(events: DataFrame) -> DataFrame:
    """Add a `seq` column that breaks timestamp ties by funnel stage: view, add-to-cart, purchase."""
    return events.withColumn(
        "seq", F.array_position(F.lit(list(_FUNNEL_STAGES)), F.col("behavior"))
    )


def purchase_funnel(events: DataFrame, within: str = "1 hour") -> DataFrame:
    """Count views per day and category, and how many converted to an add-to-cart and then to a purchase.

    Both steps must have the same user and item as the view, and occur less than `within` after it.
    """
    behavior = F.col("behavior")
    funnel_events = with_funnel_order(
        events.filter(
            behavior.isin(*_FUNNEL_STAGES) & all_not_null(*CART_KEYS, "category_id")
        )
    )
    order_cols = ("ts", "seq", "category_id")
    event_counts = funnel_events.groupBy(*CART_KEYS, *order_cols, "behavior").agg(
        F.count("*").alias("cnt")
    )
    # Only the first add-to-cart after a view needs checking, as it leaves the most time for a purchase.
    timeline = (
        Timeline.of(event_counts, CART_KEYS, order_cols, like=funnel_events)
        .scan(bought_at=next_value(F.when(behavior == BUY, F.col("ts"))))
        .scan(cart=next_value(F.when(behavior == CART, F.struct("ts", "bought_at"))))
    )

    def count_converted_views(stage_ts_col: str) -> Column:
        return F.sum(
            F.when(F.col(stage_ts_col) < later("ts", within), F.col("cnt")).otherwise(0)
        )

    return (
        timeline.rows.filter(behavior == VIEW)
        .groupBy(utc_date("ts").alias("view_date"), "category_id")
        .agg(
            F.sum("cnt").alias("n_views"),
            count_converted_views("cart.ts").alias("n_carted"),
            count_converted_views("cart.bought_at").alias("n_bought"),
        )
    )


def cart_pattern(within: str = CART_DEADLINE) -> Pattern:
    """Build a pattern for an add-to-cart followed by a purchase less than `within` later."""
    return Pattern(F.col("behavior") == CART, F.col("behavior") == BUY, within=within)


def cart_outcomes(attempts_df: DataFrame) -> DataFrame:
    """Convert `cart_pattern` match attempts to cart results: success if purchased, timeout if abandoned."""
    return attempts_df.select(
        *CART_KEYS,
        F.col("begin.ts").alias("carted_at"),
        status(F.col("matched")).alias("status"),
        F.when(F.col("matched"), first_following_event()["ts"]).alias("bought_at"),
    )


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessionize batch or streaming events per user. Inactivity of `gap` or longer ends a session."""
    # Spark merges adjacent session windows, so subtract one microsecond to split events exactly `gap` apart.
    session_window = F.session_window(
        "ts", f"{duration_to_micros(gap) - 1} microseconds"
    )
    agg_exprs = alias_columns(
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
        n_events=F.count("*"),
        n_views=F.count_if(F.col("behavior") == VIEW),
        n_buys=F.count_if(F.col("behavior") == BUY),
    )
    return (
        events.groupBy("user_id", session_window).agg(*agg_exprs).drop("session_window")
    )
