"""Group events into bursts: windows of a fixed `horizon` that start at a key's earliest unassigned event.

Unlike a session window, a burst is never extended, so its start depends on all previous bursts. To avoid
processing a continuously active key in a single task, the work is split into stages of bounded size:

1. Aggregate events with the same key and timestamp map-side into a *tick*.
2. Group ticks into blocks spanning several horizons. A burst carried over from an earlier block can only
   cover the leading ticks, so precompute the block's last burst start for each possible carry-over.
3. Compose these transitions into progressively longer periods with a fixed fan-in, until one period spans
   the valid timestamp range. Skip blocks and periods whose boundaries no burst can cross.
4. Propagate the carried-over burst start back down from each period to its children.

A block has at most one tick per unit of the feed's timestamp resolution, regardless of event volume. The folds
are written as SQL strings, which Spark parses much faster than it builds them through the Column API.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import MAX_EPOCH_SECONDS, duration_to_micros
from tidewatch.operators.rows import alias_columns, with_columns_evaluated_once

_HORIZONS_PER_BLOCK = 64
_LONG_BLOCK_DURATION = "15 minutes"
_PARTS_PER_PERIOD = 512
# Sentinel start time used when there is no previous burst.
_SENTINEL_MIN_TIME = -(2**62)


def ticks(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by key and `ts` into a count `cnt` and `first`, a struct of the lowest-`seq` event's other columns."""
    value_cols = (name for name in events.columns if name not in (*keys, "ts", "seq"))
    return events.groupBy(*keys, "ts").agg(
        *alias_columns(first=F.min(F.struct("seq", *value_cols)), cnt=F.count("*"))
    )


def bursts(ticks_df: DataFrame, keys: Sequence[str], horizon: str) -> DataFrame:
    """Aggregate ticks into one row per burst, with the tick schema and `ts` set to the burst's start time."""
    return (
        with_burst_ts(ticks_df, keys, horizon)
        .groupBy(*keys, "burst_ts")
        .agg(F.min_by("first", "ts").alias("first"), F.sum("cnt").alias("cnt"))
        .withColumnRenamed("burst_ts", "ts")
    )


def with_burst_ts(ticks_df: DataFrame, keys: Sequence[str], horizon: str) -> DataFrame:
    """Add `burst_ts`, the start time of each row's burst. Rows must have a valid `ts` and be unique by key and `ts`."""
    horizon_us = duration_to_micros(horizon)
    block_us = max(
        min(
            _HORIZONS_PER_BLOCK * (horizon_us + 1),
            duration_to_micros(_LONG_BLOCK_DURATION),
        ),
        2 * horizon_us,
    )
    value_cols = [name for name in ticks_df.columns if name not in keys]
    sorted_ticks = F.sort_array(
        F.collect_list(F.struct(F.unix_micros("ts").alias("_time"), *value_cols))
    )
    by_block = ticks_df.groupBy(*keys, F.expr(_start("unix_micros(ts)", block_us)))
    blocks = by_block.agg(
        *alias_columns(ticks=sorted_ticks, times=sorted_ticks["_time"])
    )
    # One iteration for each burst that could start in the block.
    steps = f"sequence(1, least(size(times), {_HORIZONS_PER_BLOCK}))"

    def next_start_sql(burst_start: str) -> str:
        return f"coalesce(get(times, {_bisect_right_sql('times', f'{burst_start} + {horizon_us}')}), {burst_start})"

    first_starts = (
        f"slice(times, 1, {_bisect_right_sql('times', f'start + {horizon_us}')} + 1)"
    )
    last_starts = f"transform({first_starts}, free -> aggregate({steps}, free, (opened, item) -> {next_start_sql('opened')}))"
    boundary_blocks = blocks.filter(
        _near_boundary_sql("times[0]", "element_at(times, -1)", horizon_us, block_us)
    )
    transitions = boundary_blocks.select(
        *keys,
        "start",
        *alias_columns(firsts=F.expr(first_starts), lasts=F.expr(last_starts)),
    )
    with_carryover = _with_previous_burst_start(
        blocks, transitions, keys, horizon_us, block_us
    )

    with_starts = with_columns_evaluated_once(
        with_carryover, openings=F.expr(_scan_burst_starts_sql(steps, next_start_sql))
    )
    burst_ts = F.expr(
        f"timestamp_micros(element_at(openings, {_bisect_right_sql('openings', 'tick._time')}))"
    )
    return with_starts.select(
        *keys, "openings", F.explode("ticks").alias("tick")
    ).select(
        *keys,
        *(F.col("tick")[name].alias(name) for name in value_cols),
        burst_ts.alias("burst_ts"),
    )


def _with_previous_burst_start(
    df: DataFrame,
    transitions: DataFrame,
    keys: Sequence[str],
    horizon_us: int,
    period_us: int,
) -> DataFrame:
    """Add `inherited`, the start time of the last burst before `start`, to equal-length blocks or periods.

    `transitions` covers those whose boundaries a burst may cross. It maps each possible first unassigned tick
    in the sorted `firsts` array to the resulting last burst start at the same index in `lasts`.
    """
    if period_us > duration_to_micros(f"{MAX_EPOCH_SECONDS + 1} seconds"):
        return df.withColumn("inherited", F.lit(_SENTINEL_MIN_TIME))
    period_us *= _PARTS_PER_PERIOD
    by_period = transitions.groupBy(*keys, F.expr(_start("start", period_us)))
    periods = by_period.agg(
        F.expr("sort_array(collect_list(struct(start, firsts, lasts))) AS chain")
    )

    def last_start_sql(burst_start: str) -> str:
        return f"coalesce(get(item.lasts, {_bisect_right_sql('item.firsts', f'{burst_start} + {horizon_us}')}), {burst_start})"

    # A carried-over burst may cover the entire first child, but cannot extend into the second.
    first_starts = (
        "array_compact(array_append(chain[0].firsts, get(chain, 1).firsts[0]))"
    )
    fold_sql = f"aggregate(chain, free - {horizon_us + 1}, (opened, item) -> {last_start_sql('opened')})"
    last_starts = f"transform({first_starts}, free -> {fold_sql})"
    boundary_periods = periods.filter(
        _near_boundary_sql(
            "chain[0].firsts[0]",
            "array_max(element_at(chain, -1).lasts)",
            horizon_us,
            period_us,
        )
    )
    parent_transitions = boundary_periods.select(
        *keys,
        "start",
        *alias_columns(firsts=F.expr(first_starts), lasts=F.expr(last_starts)),
    )
    with_carryover = _with_previous_burst_start(
        periods, parent_transitions, keys, horizon_us, period_us
    )

    inherited = F.expr(
        f"slice({_scan_burst_starts_sql('chain', last_start_sql)}, 1, size(chain)) AS inherited"
    )
    child_carryovers = with_carryover.select(
        *keys, F.inline(F.arrays_zip(F.expr("chain.start AS start"), inherited))
    )
    return df.join(child_carryovers, [*keys, "start"], "left").fillna(
        {"inherited": _SENTINEL_MIN_TIME}
    )


def _start(time_sql: str, period_us: int) -> str:
    return f"{time_sql} - pmod({time_sql}, {period_us}) AS start"


def _near_boundary_sql(
    first_time: str, last_time: str, horizon_us: int, period_us: int
) -> str:
    return f"{first_time} < start + {horizon_us} OR {last_time} >= start + {period_us - horizon_us}"


def _bisect_right_sql(sorted_array: str, bound: str) -> str:
    """Build a SQL binary search that counts the values <= `bound` in a non-empty sorted array."""
    bits = f"sequence(int(log2(size({sorted_array}) + 0.5D)), 0)"
    probe_index = "known + shiftleft(1, bit)"
    step = f"if(try_element_at({sorted_array}, {probe_index}) <= {bound}, {probe_index}, known)"
    return f"aggregate({bits}, 0, (known, bit) -> {step})"


def _scan_burst_starts_sql(items: str, step: Callable[[str], str]) -> str:
    """Build SQL that lists `inherited`, then the latest burst start after each `item`.

    Each step copies the accumulated array, so `items` must be small.
    """
    latest_start = step("element_at(found, -1)")
    return f"aggregate({items}, array(inherited), (found, item) -> concat(found, array({latest_start})))"
