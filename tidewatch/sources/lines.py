"""Readers and parsers for the two text formats: behaviour lines and web server access logs.

Each parser takes a batch or streaming DataFrame with a `line` column and keeps every row. It adds the typed
fields and a reject `reason`, which is null for a valid line and otherwise the first of these that applies:

    empty   the line is null or empty
    short   the line has too few fields
    id      a user, item or category id is not an integer within the range of its type
    time    the timestamp is invalid or out of range
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import fields
from tidewatch.functions.times import from_epoch, is_usable_epoch
from tidewatch.operators.rows import with_columns_evaluated_once
from tidewatch.sources.tables import read_file_stream

# Zero-based position of each field in a line. Extra trailing fields are ignored.
BEHAVIOR_POSITIONS = {
    "user_id": 0,
    "item_id": 1,
    "category_id": 2,
    "behavior": 3,
    "ts": 4,
}
ACCESS_LOG_POSITIONS = {
    "ip": 0,
    "user_id": 1,
    "ts": 3,
    "zone": 4,
    "method": 5,
    "url": 6,
}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as lines, each with its source file path."""
    return _select_file_and_line(spark.read.text(path))


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from plain text files arriving in a directory, each with its source file path."""
    return _select_file_and_line(
        read_file_stream(spark, path, "text", "value STRING", files_per_batch)
    )


def parse_behavior(lines: DataFrame) -> DataFrame:
    """Parse `user_id,item_id,category_id,behavior,epoch seconds`. Fields are not trimmed or unquoted."""
    split_df, raw_fields = _split_fields(lines, F.col("line"), ",", BEHAVIOR_POSITIONS)
    epoch_seconds = fields.strict_integer(raw_fields["ts"])
    typed_df = with_columns_evaluated_once(
        split_df,
        user_id=fields.strict_integer(raw_fields["user_id"]),
        item_id=fields.strict_integer(raw_fields["item_id"]),
        category_id=fields.strict_integer(raw_fields["category_id"], "int"),
        behavior=raw_fields["behavior"],
        ts=F.when(is_usable_epoch(epoch_seconds), from_epoch(epoch_seconds)),
    )
    bad_id = (
        F.col("user_id").isNull()
        | F.col("item_id").isNull()
        | F.col("category_id").isNull()
    )
    return _with_reject_reason(typed_df, short=raw_fields["ts"].isNull(), bad_id=bad_id)


def parse_access_log(lines: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """Parse `ip user name time zone method url`, treating the time as UTC regardless of the zone field.

    `noon_as_midnight` reads hour 12 as hour 0, to reproduce tables generated by a 12-hour parser.
    """
    split_df, raw_fields = _split_fields(
        lines, F.rtrim("line"), " ", ACCESS_LOG_POSITIONS
    )
    typed_df = with_columns_evaluated_once(
        split_df, **{**raw_fields, "ts": fields.log_time(raw_fields["ts"])}
    )
    if noon_as_midnight:
        typed_df = typed_df.withColumn("ts", fields.noon_as_midnight(F.col("ts")))
    return _with_reject_reason(
        typed_df, short=raw_fields["url"].isNull(), bad_id=F.lit(False)
    )


def valid(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid parsed rows. With `strict`, a malformed line fails the job that reads it."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string("malformed line (%s): %s", "reason", "line")
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return parsed.filter(is_valid).drop("line", "reason")


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text, reject reason and source metadata columns."""
    return parsed.filter(F.col("reason").isNotNull()).drop(
        *BEHAVIOR_POSITIONS, *ACCESS_LOG_POSITIONS
    )


def _select_file_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def _split_fields(
    lines: DataFrame, line: Column, separator: str, positions: dict[str, int]
) -> tuple[DataFrame, dict[str, Column]]:
    split_df = lines.withColumn(
        "_fields", fields.split_fields(line, separator, max(positions.values()) + 1)
    )
    return split_df, {
        name: F.get("_fields", position) for name, position in positions.items()
    }


def _with_reject_reason(
    typed_df: DataFrame, short: Column, bad_id: Column
) -> DataFrame:
    reason = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), "empty")
        .when(short, "short")
        .when(bad_id, "id")
        .when(F.col("ts").isNull(), "time")
    )
    return typed_df.withColumn("reason", reason).drop("_fields")
