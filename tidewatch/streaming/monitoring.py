"""Lag monitoring for streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import run_concurrently
from tidewatch.streaming.job import StreamJob

_SCHEMA = """ARRAY<STRUCT<
    job: STRING, input: STRING, batches: BIGINT, input_rows: BIGINT, waiting_rows: BIGINT, late_rows: BIGINT,
    pending_rows: BIGINT, latest_event_ts: BIGINT, watermark_ts: BIGINT>>"""


def lag_report(spark: SparkSession, jobs: Mapping[str, StreamJob]) -> DataFrame:
    """Return one row per watermarked input, with cumulative totals since its job first started.

    batches, input_rows   micro-batches and rows read from the source
    waiting_rows          rows read but not yet processed
    late_rows             events that arrived behind the watermark, each counted once
    pending_rows          the job's state rows, such as a key's count in a window; null unless `count_state` is set
    latest_event_ts       the latest event time in the source, processed or not
    watermark_ts          the event time up to which results are final
    watermark_lag_ms      how far the watermark trails the latest event time
    """
    job_progress = run_concurrently(spark, StreamJob.accounts, list(jobs.values()))
    rows = [
        {
            "job": job_name,
            "input": input_name,
            "batches": total.batches,
            "input_rows": total.rows,
            "waiting_rows": progress.waiting.rows,
            "late_rows": total.late,
            "pending_rows": job.pending_rows,
            "latest_event_ts": total.latest,
            "watermark_ts": progress.watermark,
        }
        for (job_name, job), progress_by_input in zip(jobs.items(), job_progress)
        for input_name, progress in progress_by_input.items()
        for total in [progress.released + progress.waiting]
    ]
    raw_df = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), _SCHEMA))
    )
    report_df = raw_df.withColumns(
        {name: F.timestamp_micros(name) for name in ("latest_event_ts", "watermark_ts")}
    )
    return report_df.withColumn(
        "watermark_lag_ms",
        F.unix_millis("latest_event_ts") - F.unix_millis("watermark_ts"),
    )
