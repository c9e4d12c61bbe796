"""Tables that are updated incrementally, one delivery (file or micro-batch) at a time.

Updates are idempotent: a table applies each delivery ID only once, so resending a file or replaying
a micro-batch after a restart has no effect. Late events are always accepted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import subtract_duration, later, slot_end, utc_date
from tidewatch.operators.ranking import (
    order_by_count_desc,
    top_n_from_panes,
    diff_rankings,
    top_n,
)
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.windows import explode_windows
from tidewatch.plans import orders
from tidewatch.plans.items import SLIDING_HOUR, TOP_N, views
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.sources.lines import parse_behavior, valid
from tidewatch.streaming.job import StreamJob

_COUNTS_SCHEMA = "day DATE, item_id BIGINT, slot_end TIMESTAMP, cnt BIGINT, merge_action STRING, delivery STRING"
_COUNTS_KEY = ["day", "item_id", "slot_end"]
_RANKINGS_SCHEMA = "day DATE, window_end TIMESTAMP, rnk BIGINT, item_id BIGINT, cnt BIGINT, old_item_id BIGINT, old_cnt BIGINT"
_RANKINGS_KEY = ["day", "window_end", "rnk"]
_RANKING_COLUMNS = ["window_end", "rnk", "item_id", "cnt"]
_SLOT_DURATION = SLIDING_HOUR.slide


def compute_content_hash(df: DataFrame) -> str:
    """Compute a delivery ID from row contents, independent of row order and storage location."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
    return "rows-" + df.agg(F.md5(F.concat_ws(":", F.count("*"), hash_sum))).first()[0]


class ViewCounts:
    """View counts per item and five-minute slot, stored in `<folder>/counts`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, _COUNTS_KEY, partition_by="day"
        )

    def merge(self, events: DataFrame, delivery_id: str) -> None:
        """Merge views from behaviour events into the counts, reading only the affected day partitions."""
        if self.table.has(delivery_id):
            return
        views_df = views(events, "item_id").withColumn(
            "slot_end", slot_end("ts", _SLOT_DURATION)
        )
        new_counts_df = views_df.groupBy(
            utc_date("slot_end").alias("day"), "item_id", "slot_end"
        ).count()
        existing_df = self.table.read()
        if not self.table.is_new():
            [days] = _collect_distinct_dates(views_df, F.col("slot_end"))
            existing_df = existing_df.filter(F.col("day").isin(days))
        merged_columns = alias_columns(
            cnt=F.zeroifnull("cnt") + F.col("count"),
            merge_action=F.when(all_not_null("cnt"), "updated").otherwise("inserted"),
            delivery=F.lit(delivery_id),
        )
        self.table.upsert(
            new_counts_df.join(existing_df, _COUNTS_KEY, "left").select(
                *_COUNTS_KEY, *merged_columns
            ),
            delivery_id,
        )

    def merge_file(self, lines_df: DataFrame) -> DataFrame:
        """Merge a file of behaviour lines and return the full table with each row's `merge_action`.

        Rows last written by this file are marked `inserted` or `updated`. All other rows are marked `kept`.
        """
        delivery_id = compute_content_hash(lines_df.select("line"))
        self.merge(valid(parse_behavior(lines_df)), delivery_id)
        action = F.when(
            F.col("delivery") == delivery_id, F.col("merge_action")
        ).otherwise("kept")
        return self.table.read().select(
            "item_id", "slot_end", "cnt", action.alias("merge_action")
        )


class HotItemBoard:
    """The most viewed items per one-hour sliding window, stored in `<folder>/rankings` alongside `ViewCounts`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = ViewCounts(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/rankings",
            _RANKINGS_SCHEMA,
            _RANKINGS_KEY,
            partition_by="day",
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*_RANKING_COLUMNS)

    def refresh(self, events: DataFrame, delivery_id: str) -> DataFrame:
        """Merge behaviour events, upsert the changed ranking rows and return them with their previous values."""
        self.counts.merge(events, delivery_id)
        if not self.table.has(delivery_id):
            changes_df = self._changes(self.counts.table.rows_of(delivery_id))
            self.table.upsert(
                changes_df.withColumn("day", utc_date("window_end")), delivery_id
            )
        return self.table.rows_of(delivery_id).drop("day")

    def refresh_file(self, lines_df: DataFrame) -> DataFrame:
        """Run `refresh` on a file of behaviour lines."""
        return self.refresh(
            valid(parse_behavior(lines_df)),
            compute_content_hash(lines_df.select("line")),
        )

    def _changes(self, updated_counts_df: DataFrame) -> DataFrame:
        """Return the ranking rows that change as a result of the updated item and slot counts.

        Counts only increase, so a window's new top N can only come from its previous top N and the updated
        items. Only windows containing updated slots are re-ranked, and only their day partitions are read.
        """
        slot_end_ts = F.col("slot_end")
        window_size = SLIDING_HOUR.size
        sort_order = order_by_count_desc("item_id")
        days_before, updated_days, days_after = _collect_distinct_dates(
            updated_counts_df,
            subtract_duration(slot_end_ts, window_size),
            slot_end_ts,
            later(slot_end_ts, window_size),
        )
        window_days = updated_days | days_after

        slot_start_ts = subtract_duration(slot_end_ts, _SLOT_DURATION)
        bounds = {
            "start": SLIDING_HOUR.start(slot_start_ts),
            "stop": SLIDING_HOUR.stop(slot_start_ts),
        }
        updated_panes_df = updated_counts_df.select(*alias_columns(**bounds)).distinct()
        affected_windows_df = explode_windows(updated_panes_df, SLIDING_HOUR).distinct()
        pane_range = F.sequence(
            F.col("start") - (SLIDING_HOUR.overlap - 1), F.col("stop") - 1
        )
        required_panes_df = updated_panes_df.select(
            F.explode(pane_range).alias("start")
        ).distinct()

        slot_counts_df = (
            self.counts.table.read()
            .filter(F.col("day").isin(days_before | window_days))
            .withColumns(bounds)
        )
        item_counts_df = slot_counts_df.join(
            required_panes_df, "start", "left_semi"
        ).join(updated_counts_df.select("item_id"), "item_id", "left_semi")
        top_updated_df = top_n_from_panes(
            item_counts_df, "item_id", SLIDING_HOUR, TOP_N
        ).join(affected_windows_df, "window_end", "left_semi")

        existing_df = (
            self.table.read()
            .filter(F.col("day").isin(window_days))
            .select(*_RANKING_COLUMNS)
        )
        previous_top_df = existing_df.join(
            affected_windows_df, "window_end", "left_semi"
        )
        candidates_df = (
            previous_top_df.unionByName(top_updated_df)
            .groupBy("window_end", "item_id")
            .agg(F.max("cnt").alias("cnt"))
        )
        return diff_rankings(
            top_n(candidates_df, ["window_end"], sort_order, TOP_N),
            previous_top_df,
            "item_id",
            prefix="old_",
        )


class OrderStates:
    """The current state of each order, stored in `<folder>/orders`. See `orders.aggregate_order_states`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/orders",
            orders.STATE_SCHEMA,
            orders.ORDER,
            merge=orders.merge_states,
        )

    def read(self) -> DataFrame:
        last_event_columns = alias_columns(
            last_type=F.col("last.event_type"), last_ts=F.col("last.ts")
        )
        return self.table.read().select(
            "order_id", "created_at", "paid_at", *last_event_columns, "n_events"
        )

    def upsert(self, order_events: DataFrame, delivery_id: str) -> None:
        """Aggregate events into order states and upsert them without reading the existing rows."""
        self.table.upsert(orders.aggregate_order_states(order_events), delivery_id)


def keep_hot_item_board(job: StreamJob, events: DataFrame) -> HotItemBoard:
    """Refresh the hot item rankings in the job's folder after every micro-batch of behaviour events."""
    rankings = HotItemBoard(job.spark, job.folder.path)
    job.for_each_batch(
        "board",
        events,
        lambda batch_df, batch_id: rankings.refresh(batch_df, f"batch-{batch_id}"),
    )
    return rankings


def keep_order_states(job: StreamJob, order_events: DataFrame) -> OrderStates:
    """Upsert every micro-batch of order events into a table in the job's folder."""
    states = OrderStates(job.spark, job.folder.path)
    job.for_each_batch(
        "orders",
        order_events,
        lambda batch_df, batch_id: states.upsert(batch_df, f"batch-{batch_id}"),
    )
    return states


def _collect_distinct_dates(df: DataFrame, *ts_columns: Column) -> list[set[date]]:
    """Collect each column's distinct UTC dates. The result is bounded: valid event times span under 116,000 days."""
    return [
        set(days)
        for days in df.agg(*(F.collect_set(utc_date(ts)) for ts in ts_columns)).first()
    ]
