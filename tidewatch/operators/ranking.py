"""Rankings within groups and within sliding windows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import format_ranking
from tidewatch.functions.times import floor_div, later
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import all_not_null
from tidewatch.operators.windows import (
    Windows,
    aggregate_panes,
    explode_windows,
    sum_panes_by_range,
)

# Long window ranges are split in several passes, each this many times finer than the previous one.
_SPLIT_RATIO = 8


def order_by_count_desc(key: str, count_col: str = "cnt") -> list[Column]:
    """Order by count descending, breaking ties by key ascending so the ranking is deterministic."""
    return [F.desc(count_col), F.asc(key)]


def with_rank(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add `rnk`, the 1-based row number within each group."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rnk", rank.cast("long"))


def top_n(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their rank in `rnk`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per group.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, got {n}")
    ranked = df.withColumn(
        "rnk", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked.filter(F.col("rnk") <= n).withColumn("rnk", F.col("rnk").cast("long"))


def top_n_per_window(
    ranges: DataFrame,
    windows: Windows,
    order: Sequence[Column],
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` keys per group and window, given each key's window ranges.

    A row outranked by `n` others with the same window range cannot make the top `n` in any of those windows.
    Such rows are pruned first, so the number of exploded rows does not grow with the number of keys. Long
    ranges rarely have identical bounds, so they are also pruned in progressively shorter, aligned segments.
    """
    range_keys = ["start", "stop", *groups]
    candidates = top_n(ranges, range_keys, order, n).drop("rnk")
    for power in range(int(math.log(windows.overlap / 2, _SPLIT_RATIO)), 0, -1):
        candidates = top_n(
            _split_window_ranges(candidates, _SPLIT_RATIO**power), range_keys, order, n
        ).drop("rnk")
    return top_n(
        explode_windows(candidates, windows), ["window_end", *groups], order, n
    )


def top_n_by_count(
    events: DataFrame, key: str, windows: Windows, n: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the `n` most frequent values of `key` per group and window, excluding null keys and groups."""
    pane_counts = aggregate_panes(
        events.filter(all_not_null(key, *groups)),
        [key, *groups],
        windows,
        cnt=F.count("*"),
    )
    return top_n_from_panes(pane_counts, key, windows, n, groups)


def top_n_from_panes(
    pane_counts: DataFrame,
    key: str,
    windows: Windows,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute `top_n_by_count` from pre-aggregated pane counts in `cnt`."""
    ranked = top_n_per_window(
        sum_panes_by_range(pane_counts, [key, *groups]),
        windows,
        order_by_count_desc(key),
        n,
        groups,
    )
    return ranked.select("window_end", *groups, "rnk", key, "cnt")


def with_window_ranks(
    panes: DataFrame, rankings: DataFrame, key: str, windows: Windows
) -> DataFrame:
    """Add `places`, an array of the key's ranking entries (`window_end`, `rnk`, `cnt`) in the pane's windows.

    Entries are first collected per block of windows, so each pane joins to at most one row.
    A pane with no entries either gets an empty array or is dropped.
    """
    block = floor_div(windows.start("window_end") - 1, windows.overlap)
    ranks_by_block = (
        rankings.withColumn("_block", F.explode(F.array(block - 1, block)))
        .groupBy(key, "_block")
        .agg(F.collect_list(F.struct("window_end", "rnk", "cnt")).alias("places"))
    )
    panes_with_block = panes.withColumn(
        "_block", floor_div(F.col("start"), windows.overlap)
    )
    first_end = windows.end(F.col("start"))
    last_end = windows.end(F.col("stop") - 1)
    pane_ranks = F.filter(
        "places", lambda entry: entry["window_end"].between(first_end, last_end)
    )
    return lookup(panes_with_block, ranks_by_block, [key, "_block"]).select(
        *panes.columns, pane_ranks.alias("places")
    )


def diff_rankings(
    rankings: DataFrame, previous: DataFrame, key: str, prefix: str, how: str = "left"
) -> DataFrame:
    """Return the ranks whose key or count differs from `previous`, with the old values in `prefix`-prefixed columns.

    With `how="full"`, ranks that exist only in `previous` are also included.
    """
    previous_key = prefix + key
    previous_cnt = prefix + "cnt"
    renamed = previous.select(
        "window_end",
        "rnk",
        F.col(key).alias(previous_key),
        F.col("cnt").alias(previous_cnt),
    )
    is_unchanged = F.col(key).eqNullSafe(F.col(previous_key)) & F.col("cnt").eqNullSafe(
        F.col(previous_cnt)
    )
    changed = rankings.join(renamed, ["window_end", "rnk"], how).filter(~is_unchanged)
    return changed.select("window_end", "rnk", key, "cnt", previous_key, previous_cnt)


def format_ranking_reports(
    rankings: DataFrame, key: str, header_delay: str = "0 seconds"
) -> DataFrame:
    """Format each window's top-N ranking as a text `report` whose header shows the window end plus `header_delay`."""
    entries = F.sort_array(
        F.collect_list(F.struct("rnk", F.col(key).alias("key"), "cnt"))
    )
    entries_by_window = rankings.groupBy("window_end").agg(entries.alias("entries"))
    report = format_ranking(later("window_end", header_delay), F.col("entries"))
    return entries_by_window.select("window_end", report.alias("report"))


def _split_window_ranges(ranges: DataFrame, length: int) -> DataFrame:
    """Split window ranges at every window index that is a multiple of `length`."""
    aligned_start = floor_div(F.col("start"), length) * length
    segments = ranges.withColumn(
        "_from", F.explode(F.sequence(aligned_start, F.col("stop") - 1, F.lit(length)))
    )
    bounds = {
        "start": F.greatest("start", "_from"),
        "stop": F.least("stop", F.col("_from") + length),
    }
    return segments.withColumns(bounds).drop("_from")
