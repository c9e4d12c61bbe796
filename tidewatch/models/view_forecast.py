"""Forecast each item's views one hour ahead to detect trending items early."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import (
    subtract_duration,
    later,
    slot_end,
    time_slot_index,
    utc_hour,
)
from tidewatch.models.training import fit_linear_regression, compute_training_cutoff
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns
from tidewatch.operators.windows import Windows, aggregate_windows
from tidewatch.plans.items import views
from tidewatch.session import materialize

_HOUR = "1 hour"
_WEEK_HOURS = 168


def forecast_views(events: DataFrame) -> DataFrame:
    """Train on earlier views, then forecast next-hour views per item for each later complete hour.

    Returns `item_id`, `window_end`, that hour's `cnt`, the actual `next_cnt` and its `forecast`.
    The model is linear in log counts. Forecasts use only views before `window_end`.
    """
    view_events = views(events, "item_id")
    cutoff = compute_training_cutoff(view_events)
    last_view_ts = F.timestamp_micros(
        F.lit(view_events.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("long")
    )
    hourly_views = materialize(_aggregate_hourly_views(view_events))

    training_data = hourly_views.filter(later("window_end", _HOUR) <= cutoff)
    log_forecast = fit_linear_regression(
        training_data, _build_features(), F.log1p("next_cnt"), default=F.log1p("cnt")
    )
    return hourly_views.filter(
        (F.col("window_end") > cutoff) & (F.col("window_end") <= last_view_ts)
    ).select(
        "item_id",
        "window_end",
        "cnt",
        "next_cnt",
        F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast"),
    )


def _aggregate_hourly_views(view_events: DataFrame) -> DataFrame:
    """Return one row per item and hour with views, including lag, lead, rolling and shop-wide counts."""
    window_end = slot_end("ts", _HOUR)
    counts = view_events.groupBy("item_id", window_end.alias("window_end")).agg(
        F.count("*").alias("cnt"),
        F.count_if(F.col("ts") >= subtract_duration(window_end, "15 minutes")).alias(
            "closing_cnt"
        ),
    )
    item_window = Window.partitionBy("item_id").orderBy(
        time_slot_index("window_end", _HOUR)
    )

    def sum_over_hours(start: int, end: int, column: Column | str = "cnt") -> Column:
        return F.zeroifnull(F.sum(column).over(item_window.rangeBetween(start, end)))

    window_columns = alias_columns(
        next_cnt=sum_over_hours(1, 1),
        previous_cnt=sum_over_hours(-1, -1),
        day_cnt=sum_over_hours(-23, 0),
        day_log_cnt=sum_over_hours(-23, 0, F.log1p("cnt")),
        week_cnt=sum_over_hours(Window.unboundedPreceding, 0)
        - sum_over_hours(Window.unboundedPreceding, -_WEEK_HOURS),
    )
    shop_hourly = view_events.groupBy(window_end.alias("window_end")).agg(
        F.count("*").alias("shop_cnt")
    )
    shop_weekly = aggregate_windows(
        view_events,
        [],
        Windows(f"{_WEEK_HOURS} hours", _HOUR),
        shop_week_cnt=F.count("*"),
    )
    return lookup(
        counts.select("*", *window_columns),
        shop_hourly.join(shop_weekly, "window_end"),
        ["window_end"],
    )


def _build_features() -> list[Column]:
    # Use the mean log count as the item's baseline because it is robust to short promotional spikes.
    baseline = F.col("day_log_cnt") / 24
    hour_angle = utc_hour("window_end") * (2 * math.pi / 24)
    daily_seasonality = [F.sin(hour_angle), F.cos(hour_angle)]
    return [
        F.log1p("cnt"),
        F.log1p("closing_cnt"),
        F.log1p("previous_cnt"),
        F.log1p(F.col("day_cnt") / 24),
        F.log1p(F.col("week_cnt") / F.col("shop_week_cnt") * F.col("shop_cnt")),
        baseline,
        *daily_seasonality,
        *(baseline * term for term in daily_seasonality),
    ]
