"""Ingestion jobs that load raw feeds into tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import utc_date
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.plans.lateness import TRAFFIC_DELAY
from tidewatch.plans.quality import (
    LOOKAHEAD_LINES,
    union_feed_results,
    flag_future_timestamps,
)
from tidewatch.session import materialize, run_concurrently
from tidewatch.sources.lines import malformed, parse_access_log, parse_behavior, valid
from tidewatch.sources.outputs import store, write_partitioned_by_day
from tidewatch.sources.tables import EVENT_TABLES, Feed
from tidewatch.streaming.job import StreamJob

ARCHIVE_SCHEMA = "shard BIGINT, record_offset BIGINT, payload STRING, append_date DATE"


def quarantine_malformed_lines(
    parsed_df: DataFrame, output: str, strict: bool
) -> DataFrame:
    """Write malformed lines to `quarantine` and return the valid lines.

    With `strict`, any malformed line fails the job after the quarantine write, before other tables are modified.
    """
    rejected_df = store(malformed(parsed_df), output, "quarantine")
    if strict and (example := rejected_df.first()):
        raise ValueError(
            f"malformed line ({example.reason}): {example.line}; {output}/quarantine lists all of them"
        )
    return valid(parsed_df)


def load_behavior_lines(
    lines_df: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Parse behaviour lines into typed rows. Writes `events`, partitioned by day, and `quarantine`."""
    return write_partitioned_by_day(
        quarantine_malformed_lines(parse_behavior(lines_df), output, strict),
        output,
        "events",
    )


def load_access_log(
    lines_df: DataFrame,
    output: str,
    strict: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Parse access log lines into typed rows. Writes `requests`, partitioned by day, and `quarantine`."""
    requests_df = quarantine_malformed_lines(
        parse_access_log(lines_df, noon_as_midnight), output, strict
    )
    return write_partitioned_by_day(requests_df.drop("zone"), output, "requests")


def guard_access_log(
    lines_df: DataFrame,
    output: str,
    lookahead_lines: int = LOOKAHEAD_LINES,
    delay: str = TRAFFIC_DELAY,
) -> DataFrame:
    """Validate a log for the streaming traffic job. Writes valid `lines`, and writes and returns `quarantine`.

    Lines are quarantined if they are malformed or timestamped ahead of subsequent lines.
    """
    flagged_df = flag_future_timestamps(
        parse_access_log(lines_df), lookahead_lines, delay
    )
    flagged_df = materialize(
        flagged_df.select("line_no", "line", "ts", "n_behind", "reason")
    )
    store(
        flagged_df.filter(~all_not_null("reason")).select("line_no", "line"),
        output,
        "lines",
    )
    return store(flagged_df.filter(all_not_null("reason")), output, "quarantine")


def load_feeds(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run `load_feed` on each typed feed in `data_dir` and return one row of load metrics per feed."""
    feed_metrics = run_concurrently(
        spark,
        lambda feed: load_feed(feed, spark.read.parquet(feed.path(data_dir)), output),
        EVENT_TABLES,
    )
    return union_feed_results(
        {feed.name: metrics_df for feed, metrics_df in zip(EVENT_TABLES, feed_metrics)}
    )


def load_feed(feed: Feed, df: DataFrame, output: str) -> DataFrame:
    """Validate a feed's schema, then write `<feed>/events` partitioned by day and `<feed>/quarantine` with reasons.

    Returns one row of reconciliation metrics computed from the written tables: rows rejected as
    `null_key` or `bad_time`, rows `loaded`, and how many loaded rows were duplicates (`resent`).
    """
    feed.check(df)
    feed_dir = f"{output}/{feed.name}"
    reason = F.when(~all_not_null(feed.key), "null_key").when(
        ~feed.has_time(), "bad_time"
    )
    rejected_df = store(
        df.withColumn("reason", reason).filter(all_not_null("reason")),
        feed_dir,
        "quarantine",
    )
    loaded_df = write_partitioned_by_day(
        feed.timed(df.filter(all_not_null(feed.key))), feed_dir, "events"
    )

    event_counts_df = (
        loaded_df.groupBy(*loaded_df.drop("seq").columns).count().select("ts", "count")
    )
    counts_df = event_counts_df.unionByName(
        rejected_df.groupBy("reason").count(), allowMissingColumns=True
    )

    def count_for_reason(reason_code: str | None) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("reason").eqNullSafe(reason_code), F.col("count")))
        )

    metric_columns = alias_columns(
        rows_read=F.zeroifnull(F.sum("count")),
        null_key=count_for_reason("null_key"),
        bad_time=count_for_reason("bad_time"),
        loaded=count_for_reason(None),
        resent=count_for_reason(None) - F.count("ts"),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
    )
    return counts_df.agg(*metric_columns)


def archive_topic(job: StreamJob, records_df: DataFrame) -> None:
    """Write each topic record exactly once to the `archive` output, partitioned by `append_date`.

    A redelivered record keeps its original append time, so deduplication only lists and reads that
    day's partition. No state is needed beyond the archive itself, no matter how late a duplicate
    arrives.
    """
    archive_dir = job.folder / "archive"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            "shard",
            "record_offset",
            "payload",
            utc_date("appended_at").alias("append_date"),
        )
        new_records_df = incoming_df.distinct()
        partitions = [
            archive_dir / f"append_date={day}"
            for day in incoming_df.agg(F.collect_set("append_date")).first()[0]
        ]
        if paths := [partition.path for partition in partitions if partition.exists()]:
            reader = batch_df.sparkSession.read.schema(
                f"{ARCHIVE_SCHEMA}, batch BIGINT"
            ).option("basePath", archive_dir.path)
            archived_df = reader.parquet(*paths).filter(F.col("batch") < batch_id)
            new_records_df = new_records_df.join(
                archived_df, ["shard", "record_offset"], "left_anti"
            )
        # Overwrite only this batch's partitions so that retries are idempotent.
        writer = new_records_df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "append_date", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            archive_dir.path
        )

    job.for_each_batch("archive", records_df, write_batch)
