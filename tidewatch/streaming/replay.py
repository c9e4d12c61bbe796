"""Replay stored tables into streaming jobs in batches, for backfills and test runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.rows import all_not_null
from tidewatch.operators.timeline import Timeline, sum_before
from tidewatch.session import scratch_folder, run_concurrently
from tidewatch.sources.tables import read_file_stream
from tidewatch.streaming.job import StreamJob


def assign_replay_batch(df: DataFrame, order: Column, deliveries: int) -> Column:
    """Return each row's zero-based replay batch ID, splitting the rows into consecutive ranges of the integer `order`.

    Given `total` rows with a non-null `order`, a row preceded by `before` others is assigned to batch
    `before * deliveries // total`. Ties therefore share a batch. Rows with a null `order` go to the first batch.
    """
    order_df = df.select(order.alias("order")).filter(all_not_null("order"))
    total = order_df.count()
    counts = Timeline.of(
        order_df.groupBy("order").count(), keys=(), order=("order",), like=order_df
    )
    batch_col = F.call_function(
        "div", F.col("before") * deliveries, F.lit(total)
    ).alias("number")
    lower_bounds = (
        counts.scan(before=sum_before(F.col("count")))
        .rows.groupBy(batch_col)
        .agg(F.min("order"))
        .collect()
    )
    return F.coalesce(
        *(
            F.when(order >= bound, batch_id)
            for batch_id, bound in sorted(lower_bounds, reverse=True)
        ),
        F.lit(0),
    )


class StreamReplay:
    """Replays entire tables, unchanged, as streams of `deliveries` batches. See `assign_replay_batch`."""

    def __init__(self, deliveries: int):
        if deliveries < 1:
            raise ValueError(f"a replay needs at least one delivery, got {deliveries}")
        self._deliveries = deliveries
        self._tables: list[tuple[DataFrame, Column, str]] = []

    def stream(self, df: DataFrame, order: Column | str) -> DataFrame:
        """Return a stream that replays `df` in consecutive ranges of the numeric column `order`."""
        batch_col = assign_replay_batch(
            df, F.col(order) if isinstance(order, str) else order, self._deliveries
        )
        source_path = scratch_folder(df.sparkSession, "replay")
        self._tables.append((df, batch_col, source_path))
        return read_file_stream(df.sparkSession, source_path, "parquet", df.schema)

    def run(self, *jobs: StreamJob, left_waiting: int = 0) -> None:
        """Write the batches in order. The jobs catch up concurrently after each one except the last `left_waiting`."""
        for batch_id in range(self._deliveries):
            for df, batch_col, source_path in self._tables:
                df.filter(batch_col == batch_id).write.mode("append").parquet(
                    source_path
                )
            if batch_id < self._deliveries - left_waiting:
                run_concurrently(jobs[0].spark, StreamJob.catch_up, jobs)
