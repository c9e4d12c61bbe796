"""Data quality checks to run on raw feeds before downstream use."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.fields import noon_as_midnight, zone_offset_seconds
from tidewatch.functions.times import subtract_duration, from_epoch
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.timeline import Timeline, max_before, next_values
from tidewatch.plans.lateness import TRAFFIC_DELAY

LOOKAHEAD_LINES = 9


def union_feed_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of one check across feeds, adding the feed name as a `feed` column."""
    labelled_dfs = (
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report delivery counts, distinct record counts and offset gaps per topic and shard."""
    shard_keys = ("topic", "shard")
    order_cols = ("record_offset",)
    offsets = records.groupBy(*shard_keys, *order_cols).agg(
        F.count("*").alias("deliveries")
    )
    timeline = Timeline.of(offsets, shard_keys, order_cols, like=records).scan(
        before=max_before(F.col("record_offset"))
    )
    gap = F.zeroifnull(F.col("record_offset") - F.col("before") - 1)
    agg_exprs = alias_columns(
        deliveries=F.sum("deliveries"),
        records=F.count("*"),
        first_offset=F.min("record_offset"),
        last_offset=F.max("record_offset"),
        missing=F.sum(gap),
        gaps=F.count_if(gap > 0),
        longest_gap=F.max(gap),
    )
    return timeline.rows.groupBy(*shard_keys).agg(*agg_exprs)


def find_timestamp_discrepancies(requests: DataFrame) -> DataFrame:
    """Return parsed log lines whose timestamp depends on the parsing method.

    `legacy_ts` is the result of a 12-hour parser, and `zoned_ts` is the result of applying the `zone` offset.
    """
    ts_variants = {
        "legacy_ts": noon_as_midnight(F.col("ts")),
        "zoned_ts": from_epoch(
            F.unix_seconds("ts") - F.zeroifnull(zone_offset_seconds(F.col("zone")))
        ),
    }
    has_discrepancy = (F.col("legacy_ts") != F.col("ts")) | (
        F.col("zoned_ts") != F.col("ts")
    )
    return requests.withColumns(ts_variants).filter(has_discrepancy)


def flag_future_timestamps(
    parsed: DataFrame, lookahead: int = LOOKAHEAD_LINES, delay: str = TRAFFIC_DELAY
) -> DataFrame:
    """Set `reason` to "ahead" on a valid line if most of the next valid lines by `line_no` lag it by `delay` or more.

    A single such line would advance a streaming job's watermark past the lines after it. `n_behind` counts the
    lagging lines among the next `lookahead` valid lines. Fewer lines are available at the end of the log.
    """
    is_valid = ~all_not_null("reason")
    timeline = Timeline.of(parsed, keys=(), order=("line_no",))
    with_lookahead = timeline.scan(
        _next=next_values(F.when(is_valid, F.col("ts")), lookahead)
    ).rows
    n_behind = F.size(
        F.filter("_next", lambda next_ts: next_ts <= subtract_duration("ts", delay))
    ).cast("long")
    with_counts = with_lookahead.withColumn("n_behind", F.when(is_valid, n_behind))
    ahead_reason = F.when(2 * F.col("n_behind") > F.size("_next"), "ahead")
    return with_counts.withColumn("reason", F.coalesce("reason", ahead_reason)).drop(
        "_next"
    )
