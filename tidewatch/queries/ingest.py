"""Feed ingestion and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import ingest
from tidewatch.plans import quality
from tidewatch.session import scratch_folder
from tidewatch.sources import lines
from tidewatch.sources.tables import ACCESS_LOG_LINES, BEHAVIOR_LINES, BEHAVIOR_TOPIC
from tidewatch.sources.topics import FolderTopic
from tidewatch.streaming.job import StreamJob


def parse_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid behavior lines into a typed table partitioned by day. Malformed lines are quarantined."""
    return ingest.load_behavior_lines(
        BEHAVIOR_LINES.load(spark, data_dir), scratch_folder(spark, "behavior")
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid access log lines into a typed table partitioned by day. Malformed lines are quarantined."""
    return ingest.load_access_log(
        ACCESS_LOG_LINES.load(spark, data_dir), scratch_folder(spark, "access-log")
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from both text feeds that would fail in strict mode, with the rejection reason."""
    parsers = {
        BEHAVIOR_LINES: lines.parse_behavior,
        ACCESS_LOG_LINES: lines.parse_access_log,
    }
    malformed_by_feed = {
        table.name: lines.malformed(parse(table.load(spark, data_dir)))
        for table, parse in parsers.items()
    }
    return quality.union_feed_results(malformed_by_feed).select(
        "feed", "line_no", "reason", "line"
    )


def typed_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four typed feeds into event-time tables and return a row count reconciliation."""
    return ingest.load_feeds(spark, data_dir, scratch_folder(spark, "feeds"))


def log_clock_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log lines whose timestamp changes when parsed with a 12-hour clock or with its time zone offset."""
    requests = lines.valid(
        lines.parse_access_log(ACCESS_LOG_LINES.load(spark, data_dir))
    )
    return quality.find_timestamp_discrepancies(requests).select(
        "line_no", "ts", "legacy_ts", "zoned_ts"
    )


def log_future_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines quarantined because their timestamps are too far ahead of subsequent lines."""
    rejected = ingest.guard_access_log(
        ACCESS_LOG_LINES.load(spark, data_dir), scratch_folder(spark, "guarded-log")
    )
    return rejected.filter(F.col("reason") == "ahead").drop("reason")


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behavior lines to a file-backed topic as records with null keys, and read them back."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    topic.publish(BEHAVIOR_LINES.load(spark, data_dir))
    return topic.read(spark).select("topic", "record_key", "payload")


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated archive, and read the archive back."""
    job = StreamJob(spark, scratch_folder(spark, "archive"))
    ingest.archive_topic(job, FolderTopic(BEHAVIOR_TOPIC.path(data_dir)).stream(spark))
    job.catch_up()
    return job.output("archive", ingest.ARCHIVE_SCHEMA)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each captured topic and shard for duplicate and missing offsets."""
    return quality.audit_offsets(BEHAVIOR_TOPIC.load(spark, data_dir))
