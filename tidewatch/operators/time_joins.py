"""Temporal joins between two kinds of events.

A range join would compare every row with every event of the same key. These operators instead union
both sides into one timeline and scan it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import all_not_null
from tidewatch.operators.timeline import Timeline, max_before, sum_before

# On equal timestamps, a row sorts before the counts that enter or leave its trailing window.
_ROW, _ENTERS, _LEAVES = range(3)


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], within: str, output_col: str
) -> DataFrame:
    """Return the `left` rows that occur at, or less than `within` after, a `right` row with the same key.

    `output_col` holds the `ts` of the latest matching `right` row. Duplicates in `left` are kept, with no fan-out.
    """

    def tag_timestamps(events: DataFrame, side: int) -> DataFrame:
        return events.select(*keys, "ts", F.lit(side).alias("side"))

    combined = tag_timestamps(right, 0).unionByName(tag_timestamps(left, 1)).distinct()
    timeline = Timeline.of(combined, keys, ("ts", "side"), like=tag_timestamps(left, 1))
    scanned = timeline.scan(
        **{output_col: max_before(F.when(F.col("side") == 0, F.col("ts")))}
    ).rows
    matched = scanned.filter(
        (F.col("side") == 1) & (F.col("ts") < later(output_col, within))
    ).drop("side")
    return lookup(left, matched, [*keys, "ts"])


def with_trailing_count(
    df: DataFrame,
    counts: DataFrame | Column,
    keys: Sequence[str],
    lookback: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """For each row, sum its key's `counts` over the trailing window [`ts` - `lookback`, `ts`).

    `df` must have a unique `seq`. `counts` must be unique on the keys and `ts`, with columns `cnt` and `last_ts`.
    Returns the rows with the sum in `cnt` and the latest `last_ts` in the window, or null, in `last_ts`.

    If one table holds both rows and counts, pass it as `df` and pass a predicate selecting the counts as `counts`. This
    avoids reading it once per side and lets hot keys be detected from a cheaper table, `like`. See `Timeline.of`.
    """
    if isinstance(counts, DataFrame):
        tagged = counts.select(
            *keys, "ts", "cnt", "last_ts", F.lit(_ENTERS).alias("side")
        )
        return with_trailing_count(
            df.unionByName(tagged, allowMissingColumns=True),
            all_not_null("side"),
            keys,
            lookback,
        )
    side = F.col("side")
    cnt = F.col("cnt")
    last_ts = F.col("last_ts")

    def explode_sides(events: DataFrame) -> DataFrame:
        sides = F.when(counts, F.lit([_ENTERS, _LEAVES])).otherwise(F.lit([_ROW]))
        ts = F.when(side == _LEAVES, later("ts", lookback)).otherwise(F.col("ts"))
        seq = F.when(side == _ROW, F.col("seq")).otherwise(0)
        return events.withColumn("side", F.explode(sides)).withColumns(
            {"ts": ts, "seq": seq}
        )

    timeline = Timeline.of(
        explode_sides(df),
        keys,
        ("ts", "side", "seq"),
        like=None if like is None else explode_sides(like),
    )
    delta = F.when(side == _ENTERS, cnt).when(side == _LEAVES, -cnt)
    running_totals = timeline.scan(
        cnt=sum_before(delta), last_ts=max_before(F.when(side != _ROW, last_ts))
    ).rows
    return (
        running_totals.filter(side == _ROW)
        .withColumn("last_ts", F.when(cnt > 0, last_ts))
        .drop("side")
    )
