"""Skew-tolerant window functions over the preceding and following rows of each key.

A window partitioned by key sorts all of a key's rows in one task. A `Timeline` splits hot keys
into slices, evaluates the window per slice, and merges each result with one summary row from each
of the key's other slices. Other keys have a single slice, so without hot keys this is a plain window.
Hot-key rows are materialized once, and all summaries are computed from that table.

Split points are sampled from the rows, as in range partitioning, and include every order column,
so they can also split a burst of events with the same timestamp. They only affect how work is
distributed: the results are the same for any split points.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.operators.rows import all_not_null
from tidewatch.session import materialize, get_shuffle_partitions

# Order by event time, breaking ties by arrival order.
EVENT_ORDER = ("ts", "seq")

# Session settings: the rows per sampled split point, and the split points a key needs to count as hot.
ROWS_PER_CUT_SETTING = "spark.tidewatch.timeline.rowsPerCut"
_ROWS_PER_CUT = "2000"
MIN_CUTS_SETTING = "spark.tidewatch.timeline.minCuts"
_MIN_CUTS = "8"

# Upper bound on split points, regardless of input size. There are at most twice as many slice summaries.
MAX_SPLIT_POINTS = 16_384
_SPLIT_POINTS_PER_PARTITION = 16

_SLICE_COL = "_slice"
_WHOLE_COL = "_whole"


@dataclass(frozen=True)
class Scan:
    """An aggregation of a value over the rows preceding or following each row."""

    value: Column
    # Aggregates the named column over a window of either a slice's rows or a key's slice summaries.
    fold: Callable[[str, WindowSpec], Column]
    # Aggregates a slice into a summary, given the value and the row's position.
    summary: Callable[[Column, Column], Column]
    # Combines the result within the slice with the result across the other slices.
    merge: Callable[[Column, Column], Column]
    # If set, only the first `depth` non-null values of a slice go into its summary.
    depth: int | None = None


def previous_value(value: Column) -> Scan:
    """Build a scan for the previous non-null value."""
    return Scan(
        value,
        fold=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda column, position: F.max_by(
            column, F.when(column.isNotNull(), position)
        ),
        merge=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the next non-null value."""
    return Scan(
        value,
        fold=lambda name, window: _lead_ignore_nulls(name, 1).over(window),
        summary=lambda column, position: F.min_by(
            column, F.when(column.isNotNull(), position)
        ),
        merge=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum of the preceding values, or null if there are none."""
    return Scan(
        value,
        fold=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        merge=F.greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of the preceding values, or 0 if there are none."""
    return Scan(
        value,
        fold=lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_frame(window))
        ),
        summary=lambda column, _: F.sum(column),
        merge=lambda in_slice, cross_slice: in_slice + F.zeroifnull(cross_slice),
    )


def next_values(value: Column, count: int) -> Scan:
    """Build a scan that collects up to `count` next non-null values into an array."""

    def concat_and_truncate(*arrays: Column) -> Column:
        return F.slice(
            F.concat(*(F.coalesce(array, F.array()) for array in arrays)), 1, count
        )

    def collect_in_order(column: Column, position: Column) -> Column:
        entry = F.when(
            column.isNotNull(),
            F.struct(position.alias("position"), column.alias("values")),
        )
        # Return null rather than an empty array, so IGNORE NULLS skips slices with no values.
        return F.when(
            F.count(column) > 0,
            F.flatten(F.sort_array(F.collect_list(entry))["values"]),
        )

    return Scan(
        F.when(value.isNotNull(), F.array(value)),
        fold=lambda name, window: concat_and_truncate(
            *(_lead_ignore_nulls(name, i + 1).over(window) for i in range(count))
        ),
        summary=collect_in_order,
        merge=concat_and_truncate,
        depth=count,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Scans can be chained and share a single shuffle of the rows."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    # The rows of the hot keys, which are split into slices. None if there are no hot keys.
    _large: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        like: DataFrame | None = None,
    ) -> Timeline:
        """Order `df` within `keys`. Runs a column-pruned job to detect hot keys and another to materialize any found.

        The `order` columns must be non-null integers or timestamps that are jointly unique within a key.
        Without keys, all rows form one sequence. If `df` is expensive to compute, split points can be sampled
        from `like`, a cheaper DataFrame with the same key and order columns and a similar distribution.
        """
        split_points = _sample_split_points(df if like is None else like, keys, order)
        if keys and not split_points:
            return cls(df, tuple(keys), tuple(order))
        position = _position(df, keys, order)
        if not keys:
            # Give all rows one constant key, which is treated as hot regardless of row count.
            sliced = _with_slice_id(df, split_points, position).withColumn(
                _WHOLE_COL, all_not_null(*order)
            )
            return cls(sliced, (_WHOLE_COL,), tuple(order), sliced)
        is_hot_key = F.xxhash64(*keys).isin(
            sorted({point[0] for point in split_points})
        )
        hot_rows = materialize(
            _with_slice_id(df.filter(is_hot_key), split_points, position)
        )
        other_rows = df.filter(~is_hot_key).withColumn(_SLICE_COL, F.lit(0))
        return cls(
            other_rows.unionByName(hot_rows), tuple(keys), tuple(order), hot_rows
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COL, _WHOLE_COL)

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column for each scan."""
        if self._large is None:
            return replace(self, _rows=self._within_slices(self._rows, scans))
        # Safe to broadcast: there is one row per hot-key slice, so MAX_SPLIT_POINTS bounds the size.
        cross_slice = F.broadcast(self._across_slices(scans))
        merged_cols = {
            name: scan.merge(F.col(name), F.col("_far")[name])
            for name, scan in scans.items()
        }

        def apply_scans(df: DataFrame) -> DataFrame:
            joined = self._within_slices(df, scans).join(
                cross_slice, self._slice_id() == F.col("_slice_id"), "left"
            )
            return joined.withColumns(merged_cols).drop("_slice_id", "_far")

        return replace(
            self, _rows=apply_scans(self._rows), _large=apply_scans(self._large)
        )

    def _in_slice(self) -> WindowSpec:
        partition_cols = (
            self._keys if self._large is None else (*self._keys, _SLICE_COL)
        )
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _slice_id(self) -> Column:
        return F.struct(*self._keys, _SLICE_COL)

    def _within_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        values = df.withColumns({name: scan.value for name, scan in scans.items()})
        return values.withColumns(
            {name: scan.fold(name, self._in_slice()) for name, scan in scans.items()}
        )

    def _across_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """For each slice of a hot key, evaluate every scan over the summaries of the key's other slices."""
        values = self._large.withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for name, scan in scans.items():
            if scan.depth is not None:
                values = values.withColumn(
                    name,
                    F.when(
                        F.count(name).over(running_window) <= scan.depth, F.col(name)
                    ),
                )
        summaries = values.groupBy(*self._keys, _SLICE_COL).agg(
            *(
                scan.summary(F.col(name), F.struct(*self._order)).alias(name)
                for name, scan in scans.items()
            )
        )
        key_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COL)
        scan_cols = (
            scan.fold(name, key_window).alias(name) for name, scan in scans.items()
        )
        return summaries.select(
            self._slice_id().alias("_slice_id"), F.struct(*scan_cols).alias("_far")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lead_ignore_nulls(name: str, offset: int) -> Column:
    return F.expr(f"lead(`{name}`, {offset}) IGNORE NULLS")


def _position(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return a row's global sort position as an array of longs: the key hash, then the order columns."""
    dtypes = dict(df.dtypes)
    order_cols = (
        F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in order
    )
    return F.array(
        *(
            column.cast("long")
            for column in (F.xxhash64(*keys) if keys else F.lit(0), *order_cols)
        )
    )


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[list[int]]:
    """Sample row positions and return those belonging to hot keys, in sorted order.

    With the default settings, a key is hot if it has at least half an average shuffle partition's
    rows and no fewer than about 16,000.
    """
    spark = df.sparkSession
    rows_per_sample = int(spark.conf.get(ROWS_PER_CUT_SETTING, _ROWS_PER_CUT))
    min_samples = int(spark.conf.get(MIN_CUTS_SETTING, _MIN_CUTS)) if keys else 1
    num_partitions = get_shuffle_partitions(spark)
    samples = (
        df.select(*keys, *(name for name in order if name not in keys))
        .sample(1 / rows_per_sample, seed=0)
        .select(_position(df, keys, order).alias("position"))
        # Repartition so only a few tasks, rather than every scan task, send their top candidates to the driver.
        .repartition(math.isqrt(num_partitions))
        .orderBy(F.xxhash64("position"))
        .take(min(MAX_SPLIT_POINTS, _SPLIT_POINTS_PER_PARTITION * num_partitions))
    )
    samples_per_key = Counter(row.position[0] for row in samples)
    return sorted(
        row.position
        for row in samples
        if samples_per_key[row.position[0]] >= min_samples
    )


def _with_slice_id(
    df: DataFrame, split_points: list[list[int]], position: Column
) -> DataFrame:
    """Add each row's slice ID: the number of sorted `split_points` at or before its position.

    The binary search is unrolled into one projection per level to stay within whole-stage codegen.
    """
    df = df.withColumns({"_position": position, _SLICE_COL: F.lit(0)})
    for bit in reversed(range(max(len(split_points), 1).bit_length())):
        midpoints = F.from_json(
            F.lit(json.dumps(split_points[(1 << bit) - 1 :: 2 << bit])),
            "array<array<long>>",
        )
        upper_half = F.when(
            F.get(midpoints, _SLICE_COL) <= F.col("_position"), 1
        ).otherwise(0)
        df = df.withColumn(_SLICE_COL, F.col(_SLICE_COL) * 2 + upper_half)
    return df.drop("_position")
