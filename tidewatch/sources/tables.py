"""The input tables and their declared schemas.

A data directory holds each table as `<name>.parquet`, which may be a single file or a directory of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.times import from_epoch, is_usable_epoch
from tidewatch.sources.folders import Folder


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming files, or a single file, as a stream."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


@dataclass(frozen=True)
class Table:
    """A Parquet table whose schema is declared and never inferred."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        return read_file_stream(spark, path, "parquet", self.schema, files_per_batch)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's raw rows from a data directory."""
        return self.read(spark, self.path(data_dir))

    def check(self, df: DataFrame) -> None:
        """Raise `ValueError` unless `df` has every declared column with the declared type."""
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise ValueError(
                f"{self.name} does not match its schema: {'; '.join(mismatches)}"
            )


@dataclass(frozen=True)
class Feed(Table):
    """A table of typed events with an entity `key` column and an epoch event-time column."""

    key: str
    time_column: str = "event_time"
    time_unit: str = "second"

    def has_time(self) -> Column:
        return is_usable_epoch(F.col(self.time_column), self.time_unit)

    def timed(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid event time and replace the epoch column with the timestamp `ts`."""
        # The guard keeps the conversion from overflowing if Spark evaluates it ahead of the filter.
        ts = F.when(
            self.has_time(), from_epoch(F.col(self.time_column), self.time_unit)
        )
        return df.filter(self.has_time()).withColumn("ts", ts).drop(self.time_column)

    def events(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the events with valid timestamps from a data directory."""
        return self.timed(self.load(spark, data_dir))

    def event_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the events with valid timestamps from a data directory."""
        return self.timed(self.stream(spark, self.path(data_dir)))


BEHAVIOR_EVENTS = Feed(
    "behavior_events",
    "user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, event_time BIGINT",
    key="item_id",
)
WEB_REQUESTS = Feed(
    "web_requests",
    "seq BIGINT, ip STRING, user_name STRING, http_method STRING, url STRING, event_ms BIGINT",
    key="ip",
    time_column="event_ms",
    time_unit="millisecond",
)
LOGIN_EVENTS = Feed(
    "login_events",
    "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, event_time BIGINT",
    key="user_id",
)
ORDER_EVENTS = Feed(
    "order_events",
    "seq BIGINT, order_id BIGINT, event_type STRING, event_time BIGINT",
    key="order_id",
)
EVENT_TABLES = (BEHAVIOR_EVENTS, WEB_REQUESTS, LOGIN_EVENTS, ORDER_EVENTS)

BEHAVIOR_LINES = Table("behavior_lines", "line_no BIGINT, line STRING")
ACCESS_LOG_LINES = Table("access_log_lines", "line_no BIGINT, line STRING")

# These two tables store timestamps without a time zone. Declaring them as TIMESTAMP reads them as UTC.
BEHAVIOR_TOPIC = Table(
    "behavior_topic",
    "record_offset BIGINT, shard BIGINT, topic STRING, record_key STRING, payload STRING, "
    "appended_at TIMESTAMP",
)
JSON_EVENTS = Table(
    "events",
    "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
)
