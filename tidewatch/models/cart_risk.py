"""Predict cart abandonment at the time an item is added to the cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later
from tidewatch.models.training import fit_logistic_regression, compute_training_cutoff
from tidewatch.operators.rows import all_not_null
from tidewatch.operators.sequences import attempts
from tidewatch.operators.timeline import Timeline, sum_before
from tidewatch.plans.shoppers import (
    CART_DEADLINE,
    CART_KEYS,
    cart_pattern,
    with_funnel_order,
)
from tidewatch.session import materialize

# Grouping keys for the historical cart and purchase counts used as features.
_HISTORY_KEYS = ("user_id", "category_id")


def predict_cart_timeouts(events: DataFrame, timeout: str = CART_DEADLINE) -> DataFrame:
    """Train on earlier carts, then predict each later cart's `risk` of not being purchased within `timeout`.

    Returns `user_id`, `item_id`, `carted_at`, the actual outcome `timed_out`, and the predicted `risk`.
    Features are the user's and the category's cart-to-purchase conversion rates up to that event.
    """
    pattern = cart_pattern(timeout)
    funnel_events = with_funnel_order(
        events.filter(all_not_null(*CART_KEYS) & pattern.concerns())
    )
    steps = funnel_events.groupBy(*CART_KEYS, "ts", "seq", "behavior").agg(
        F.min("category_id").alias("category_id")
    )
    for key in _HISTORY_KEYS:
        counts = {
            f"{key}_carts": sum_before(pattern.begin.cast("long")),
            f"{key}_buys": sum_before(pattern.then.cast("long")),
        }
        steps = materialize(
            Timeline.of(steps, [key], ("ts", "seq", *CART_KEYS), like=funnel_events)
            .scan(**counts)
            .rows
        )
    outcomes = attempts(steps, CART_KEYS, pattern)
    carts = materialize(
        outcomes.select(*CART_KEYS, "begin.*", (~F.col("matched")).alias("timed_out"))
    )

    cutoff = compute_training_cutoff(carts)
    # Exclude carts whose deadline falls after the cutoff to avoid label leakage.
    training_carts = carts.filter(later("ts", timeout) <= cutoff)
    risk = fit_logistic_regression(
        training_carts,
        [_log_buy_rate(key) for key in _HISTORY_KEYS],
        F.col("timed_out"),
    )
    return carts.filter(F.col("ts") > cutoff).select(
        *CART_KEYS, F.col("ts").alias("carted_at"), "timed_out", risk.alias("risk")
    )


def _log_buy_rate(key: str) -> Column:
    """Return the log of the cart-to-purchase rate, with the rate Laplace-smoothed towards 0.5 for small counts."""
    return F.log((F.col(f"{key}_buys") + 1) / (F.col(f"{key}_carts") + 2))
