"""Streaming deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.streaming.job import StreamJob


def add_deduplicated_output(job: StreamJob, name: str, df: DataFrame) -> None:
    """Write each distinct row to the output `name` once, in the micro-batch where it first appears.

    On a stream, `dropDuplicates` would shuffle all duplicates of a row to one task. Partial aggregation
    combines them before the shuffle.
    """
    batch_time = F.col("_batch_time")
    distinct_df = (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_new"))
    )

    def write_new_rows(updated_df: DataFrame, batch_id: int) -> None:
        job.write(name, updated_df.filter("_new").drop("_new"), batch_id)

    job.for_each_batch(name, distinct_df, write_new_rows, mode="update")
