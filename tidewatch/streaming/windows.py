"""Sliding window aggregations over streams.

Each window is emitted once, when the latest event time minus the allowed `delay` reaches its last millisecond.
A late event still counts towards any of its windows that remain open.

The state store holds one row per open window, regardless of key cardinality. Per-key counts are buffered as panes
in a `BatchStateStore`, and the batch operators sum them for the windows that each micro-batch closes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from tidewatch.functions.times import duration_to_micros
from tidewatch.operators.ranking import top_n_from_panes
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sketches import distinct_sketch
from tidewatch.operators.windows import (
    Windows,
    aggregate_panes,
    explode_windows,
    sum_panes_by_range,
)
from tidewatch.session import materialize, temporary_tables
from tidewatch.streaming.carry import BatchStateStore
from tidewatch.streaming.intake import StreamInput
from tidewatch.streaming.job import BatchHandler, StreamJob


@dataclass(frozen=True, eq=False)
class WindowCounts:
    """Counts per key and window, for `add_counts` or `add_ranking`. `pane_rows` streams the key, `ts` and `cnt`."""

    pane_rows: DataFrame
    key: str
    windows: Windows


def count_by_window(
    job: StreamJob,
    source: StreamInput,
    delay: str,
    predicate: Column,
    key: str,
    windows: Windows,
) -> WindowCounts:
    """Count the events that match `predicate`, per key and window."""
    return count_inputs_by_window(job, [source], delay, predicate, key, windows)


def count_inputs_by_window(
    job: StreamJob,
    sources: Sequence[StreamInput],
    delay: str,
    predicate: Column,
    key: str,
    windows: Windows,
) -> WindowCounts:
    """Like `count_by_window`, but over multiple inputs. The slowest input's watermark decides when a window closes."""
    return WindowCounts(
        _build_pane_stream(
            job, sources, delay, predicate, [key], windows, cnt=F.count("*")
        ),
        key,
        windows,
    )


def estimate_distinct_by_window(
    job: StreamJob,
    source: StreamInput,
    delay: str,
    predicate: Column,
    value_col: str,
    windows: Windows,
) -> DataFrame:
    """Return the event count (`cnt`) and approximate distinct count of `value_col` (`members`) per `window_end`."""
    panes_df = _build_pane_stream(
        job,
        [source],
        delay,
        predicate,
        [],
        windows,
        cnt=F.count("*"),
        sketch=distinct_sketch(value_col),
    )
    aggregates = alias_columns(
        cnt=F.sum("cnt"), members=F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    )
    totals_df = _group_by_window(panes_df, windows).agg(*aggregates)
    return totals_df.select(F.col("window.end").alias("window_end"), "cnt", "members")


def add_counts(job: StreamJob, name: str, counts: WindowCounts) -> None:
    """Write each key's `cnt` per `window_end` to the output `name` when the window closes."""

    def write_counts(closed_panes_df: DataFrame, batch_id: int) -> None:
        totals_df = explode_windows(
            sum_panes_by_range(closed_panes_df, [counts.key]), counts.windows
        )
        job.write(name, totals_df.select(counts.key, "window_end", "cnt"), batch_id)

    _add_window_close_handler(job, name, counts, write_counts, at_start=True)


def add_ranking(
    job: StreamJob,
    name: str,
    counts: WindowCounts,
    key: str,
    n: int,
    handler: BatchHandler,
) -> None:
    """Pass the top `n` keys of each window from `count_by_window` to `handler` when the window closes."""

    def emit_top_n(closed_panes_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            handler(
                materialize(top_n_from_panes(closed_panes_df, key, counts.windows, n)),
                batch_id,
            )

    _add_window_close_handler(job, name, counts, emit_top_n)


def _add_window_close_handler(
    job: StreamJob,
    name: str,
    counts: WindowCounts,
    handler: BatchHandler,
    at_start: bool = False,
) -> None:
    """Call `handler` with the panes, restricted to the windows that each micro-batch closes.

    With `at_start`, the first micro-batch is passed even if it closes no window, so that the output is initialized.
    """
    windows = counts.windows
    state_store = BatchStateStore(job.folder / "_waiting" / name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        next_window = windows.start("window_end")
        bounds = alias_columns(start=F.min(next_window) - 1, stop=F.max(next_window))
        panes_df = state_store.take_in(batch_df.observe(observation, *bounds), batch_id)
        start = observation.get["start"]
        stop = observation.get["stop"]
        if stop is not None:
            handler(
                _restrict_to_window_range(panes_df, windows, F.lit(start), F.lit(stop)),
                batch_id,
            )
        elif at_start and batch_id == 0:
            handler(
                _restrict_to_window_range(panes_df.limit(0), windows, F.lit(0)),
                batch_id,
            )
        state_store.pass_on(
            batch_df,
            batch_id,
            all_not_null("ts") if stop is None else windows.stop("ts") > stop,
        )

    def count_pending_rows(watermark: Column) -> int:
        panes_df = job.spark.read.parquet(state_store.latest())
        totals_df = sum_panes_by_range(
            _restrict_to_window_range(panes_df, windows, windows.start(watermark)),
            [counts.key],
        )
        return totals_df.agg(
            F.zeroifnull(F.sum(F.col("stop") - F.col("start")))
        ).first()[0]

    # This aggregation emits each non-empty window once, when the watermark closes it.
    closed_windows_df = (
        _group_by_window(counts.pane_rows, windows)
        .count()
        .select(F.col("window.end").alias("window_end"))
    )
    combined_df = counts.pane_rows.unionByName(
        closed_windows_df, allowMissingColumns=True
    )
    job.for_each_batch(
        name, combined_df, process_batch, count_pending=count_pending_rows
    )


def _restrict_to_window_range(
    panes_df: DataFrame, windows: Windows, start: Column, stop: Column | None = None
) -> DataFrame:
    """Clip each pane's window index range to [`start`, `stop`) and drop empty ranges. `stop` is optional."""
    clipped_stop = (
        windows.stop("ts") if stop is None else F.least(windows.stop("ts"), stop)
    )
    clipped_df = panes_df.withColumns(
        {"start": F.greatest(windows.start("ts"), start), "stop": clipped_stop}
    )
    return clipped_df.filter(
        all_not_null("cnt") & (F.col("start") < F.col("stop"))
    ).drop("ts", "window_end")


def _group_by_window(panes_df: DataFrame, windows: Windows) -> GroupedData:
    return panes_df.groupBy(F.window("ts", windows.size, windows.slide))


def _build_pane_stream(
    job: StreamJob,
    sources: Sequence[StreamInput],
    delay: str,
    predicate: Column,
    keys: Sequence[str],
    windows: Windows,
    **aggregates: Column,
) -> DataFrame:
    def pre_aggregate(events: DataFrame) -> DataFrame:
        return aggregate_panes(
            events, keys, windows, ts=F.max("ts"), **aggregates
        ).drop("start", "stop")

    # Spark closes a window at its exclusive end, 1 ms after its last millisecond, so shorten the delay to match.
    spark_delay = f"{max(duration_to_micros(delay) // duration_to_micros('1 millisecond') - 1, 0)} milliseconds"
    first_window_end = windows.end(windows.start("ts"))
    streams = (
        job.watermarked(source, spark_delay, predicate, first_window_end, pre_aggregate)
        for source in sources
    )
    return reduce(DataFrame.unionByName, streams)
