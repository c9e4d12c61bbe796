"""Topics backed by Kafka, or by a directory of records when no broker is available.

Both backends write records of `topic`, `record_key` and `payload`, and stream them back with the
`BEHAVIOR_TOPIC` schema, so jobs can use either interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.folders import Folder
from tidewatch.sources.tables import BEHAVIOR_TOPIC

DEFAULT_TOPIC = "test"
KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet records, captured from a broker or published directly."""

    path: str
    name: str = DEFAULT_TOPIC

    def publish(self, lines: DataFrame) -> None:
        """Append the lines as records. Each task writes a new shard, so only one publisher may run at a time."""
        spark = lines.sparkSession
        Folder(spark, self.path).create()
        first_shard = self.read(spark).agg(F.zeroifnull(F.max("shard") + 1)).first()[0]
        metadata_columns = {
            "shard": F.spark_partition_id().cast("long") + first_shard,
            # The lower 33 bits of this id are the row index within the partition.
            "record_offset": F.monotonically_increasing_id().bitwiseAND(2**33 - 1),
            "appended_at": F.current_timestamp(),
        }
        lines_to_records(lines, self.name).withColumns(metadata_columns).write.mode(
            "append"
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return BEHAVIOR_TOPIC.read(spark, self.path).filter(F.col("topic") == self.name)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic's records, reading at most `batch_limit` files per micro-batch."""
        return BEHAVIOR_TOPIC.stream(spark, self.path, batch_limit).filter(
            F.col("topic") == self.name
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    A job resumes from the offsets in its own checkpoint, so `starting_offsets` applies only to
    its first run. `options` are passed to the connector unchanged.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, lines: DataFrame) -> None:
        to_kafka(lines_to_records(lines, self.name)).write.format("kafka").options(
            **self.write_options()
        ).save()

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic's records, reading at most `batch_limit` records per micro-batch."""
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.read_options(batch_limit))
            .load()
        )

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read_options(self, batch_limit: int | None = None) -> dict[str, str]:
        options = {"subscribe": self.name, "startingOffsets": self.starting_offsets}
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return {**options, **self.write_options()}


def open_topic(
    location: str, name: str = DEFAULT_TOPIC, options: Mapping[str, str] | None = None
) -> FolderTopic | KafkaTopic:
    """Return a `KafkaTopic` if `location` is `kafka://host:port[,host:port]`, otherwise a `FolderTopic`."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            location.removeprefix(KAFKA_SCHEME), name, options=options or {}
        )
    return FolderTopic(location, name)


def lines_to_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each non-null line to a record with a null key and the unchanged text as its payload."""
    return lines.filter(F.col("line").isNotNull()).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("record_key"),
        F.col("line").alias("payload"),
    )


def records_to_lines(records: DataFrame) -> DataFrame:
    """Return each record's payload as `line`, along with its shard and offset."""
    return records.select("shard", "record_offset", F.col("payload").alias("line"))


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    return records.select(
        "topic", F.col("record_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source messages to the `BEHAVIOR_TOPIC` schema."""
    return messages.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("long").alias("shard"),
        "topic",
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("appended_at"),
    )
