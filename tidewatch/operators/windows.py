"""Sliding event-time windows for batch data.

Spark's `window` duplicates each event into every window that contains it before aggregating. These
operators aggregate first and explode last:

1. Events that fall in the same windows form a *pane*. Panes are aggregated map-side, so after this step
   even the hottest key has at most one row per pane.
2. A key's total changes only when a pane enters or leaves the window. A running sum over those
   deltas gives *window ranges*: consecutive windows in which the total is constant.
3. Only the ranges that remain after filtering or ranking are exploded to one row per window.

Windows are indexed from the epoch. Panes and ranges cover the indices from `start` (inclusive) to
`stop` (exclusive). The event time column is `ts`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import floor_div, duration_to_micros
from tidewatch.operators.rows import alias_columns


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows of a fixed `size` that start at every multiple of `slide`."""

    size: str
    slide: str

    def __post_init__(self) -> None:
        if not 0 < duration_to_micros(self.slide) <= duration_to_micros(self.size):
            raise ValueError(
                f"the slide must be positive and no longer than the size, got {self}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-duration_to_micros(self.size) // duration_to_micros(self.slide))

    def start(self, ts: Column | str) -> Column:
        """Return the index of the first window that ends after `ts`."""
        return (
            floor_div(
                F.unix_micros(ts) - duration_to_micros(self.size),
                duration_to_micros(self.slide),
            )
            + 1
        )

    def stop(self, ts: Column | str) -> Column:
        """Return the index of the first window that starts after `ts`."""
        return floor_div(F.unix_micros(ts), duration_to_micros(self.slide)) + 1

    def end(self, index: Column) -> Column:
        """Return the end timestamp of the window at `index`."""
        return F.timestamp_micros(
            index * duration_to_micros(self.slide) + duration_to_micros(self.size)
        )


def aggregate_panes(
    events: DataFrame, keys: Sequence[str], windows: Windows, **aggregates: Column
) -> DataFrame:
    """Aggregate events by key and pane, i.e. by the set of windows they fall in."""
    bounds = alias_columns(start=windows.start("ts"), stop=windows.stop("ts"))
    return events.groupBy(*keys, *bounds).agg(*alias_columns(**aggregates))


def accumulate_window_ranges(
    panes: DataFrame, keys: Sequence[str], *deltas: tuple[Column, Mapping[str, Column]]
) -> DataFrame:
    """Accumulate deltas into per-key window ranges with constant totals.

    Each delta pairs a window index with the amounts a pane adds to the named totals from that window
    onward. Only ranges whose first total is positive are returned.
    """
    total_cols = list(dict.fromkeys(name for _, amounts in deltas for name in amounts))
    delta_structs = [
        F.struct(
            index.alias("start"),
            *(
                amounts.get(name, F.lit(0)).cast("long").alias(name)
                for name in total_cols
            ),
        )
        for index, amounts in deltas
    ]
    key_window = Window.partitionBy(*keys).orderBy("start")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        # Repartition before exploding panes into deltas to shuffle fewer rows.
        panes.repartition(*keys)
        .select(*keys, F.inline(F.array(*delta_structs)))
        .select(
            *keys,
            "start",
            F.lead("start").over(key_window).alias("stop"),
            *(F.sum(name).over(running_window).alias(name) for name in total_cols),
        )
        .filter((F.col("start") < F.col("stop")) & (F.col(total_cols[0]) > 0))
    )


def explode_windows(ranges: DataFrame, windows: Windows) -> DataFrame:
    """Explode panes or window ranges to one row per window, identified by `window_end`."""
    exploded = ranges.withColumn(
        "window_end", F.explode(F.sequence("start", F.col("stop") - 1))
    )
    return exploded.withColumn("window_end", windows.end(F.col("window_end"))).drop(
        "start", "stop"
    )


def with_run_id(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `run`, an ID shared by a key's contiguous window ranges (gaps and islands)."""
    key_window = Window.partitionBy(*keys).orderBy("start")
    is_contiguous = F.lag("stop").over(key_window).eqNullSafe(F.col("start"))
    with_run_starts = ranges.withColumn("run", F.when(~is_contiguous, F.col("start")))
    return with_run_starts.withColumn("run", F.max("run").over(key_window))


def sum_panes_by_range(
    panes: DataFrame, keys: Sequence[str], total_cols: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum `total_cols` per key and window range, counting each pane in all of its windows."""
    return accumulate_window_ranges(
        panes,
        keys,
        (F.col("start"), {name: F.col(name) for name in total_cols}),
        (F.col("stop"), {name: -F.col(name) for name in total_cols}),
    )


def sum_events_by_range(
    events: DataFrame, keys: Sequence[str], windows: Windows, **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates per key and window range. Defaults to an event count in `cnt`."""
    aggregates = aggregates or {"cnt": F.count("*")}
    return sum_panes_by_range(
        aggregate_panes(events, keys, windows, **aggregates), keys, list(aggregates)
    )


def count_distinct_by_range(
    events: DataFrame, keys: Sequence[str], value_col: str, windows: Windows
) -> DataFrame:
    """Compute the event count (`cnt`) and exact distinct count of `value_col` (`members`) per key and window range.

    A value's pane counts as new only in windows not covered by that value's previous pane. This makes
    the distinct count a plain sum, so no set of values is ever collected.
    """
    previous_stop = F.lag("stop").over(
        Window.partitionBy(*keys, value_col).orderBy("start", "stop")
    )
    pane_counts = (
        aggregate_panes(events, [*keys, value_col], windows, cnt=F.count("*"))
        .withColumn("new_from", F.greatest("start", previous_stop))
        .groupBy(*keys, "start", "new_from", "stop")
        .agg(F.sum("cnt").alias("cnt"), F.count(value_col).alias("members"))
    )
    cnt, members = F.col("cnt"), F.col("members")
    return accumulate_window_ranges(
        pane_counts,
        keys,
        (F.col("start"), {"cnt": cnt}),
        (F.col("new_from"), {"members": members}),
        (F.col("stop"), {"cnt": -cnt, "members": -members}),
    )


def aggregate_windows(
    events: DataFrame, keys: Sequence[str], windows: Windows, **aggregates: Column
) -> DataFrame:
    """Compute additive aggregates per key and `window_end`. Defaults to an event count in `cnt`."""
    aggregates = aggregates or {"cnt": F.count("*")}
    if keys:
        totals = explode_windows(
            sum_events_by_range(events, keys, windows, **aggregates), windows
        )
    else:
        exploded = explode_windows(
            aggregate_panes(events, [], windows, **aggregates), windows
        )
        totals = exploded.groupBy("window_end").agg(
            *(F.sum(name).alias(name) for name in aggregates)
        )
    return totals.select(*keys, "window_end", *aggregates)
