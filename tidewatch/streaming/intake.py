"""Order a job's input by event time before the watermark is applied.

A backlog is rarely stored in time order. Reading it in one batch would load all of it into the state store, while
reading it file by file would let the first file advance the watermark past the others. Each source is therefore
read once into a staging area, and all staged data is published as one *release*: it is partitioned into consecutive
event-time ranges, which the job's queries process in order. Events in the same release never make each other late.

    <folder>/staged/<input>/<batch>     one micro-batch of a source, with its statistics
    <folder>/releases/<number>          the ranges not yet delivered, and the job's running totals
    <folder>/inbox/<input>/<range>      the ranges that the job's queries read

Each folder is written to a temporary path and then renamed, so an interruption never loses or duplicates data.
"""

from __future__ import annotations

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.times import duration_to_micros
from tidewatch.operators.rows import alias_columns
from tidewatch.session import get_shuffle_partitions, clone_session
from tidewatch.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]
OutputWriter = Callable[[str, DataFrame, int], None]

# Spark does not flush state when an input ends, so two sentinel events thousands of years in the future force it to.
# The second advances the watermark past all real events and past the first. Values are epoch microseconds.
_END_MARKERS = (10**17, 2 * 10**17)
_EVENTS_PER_PARTITION = 250_000
_EVENTS_PER_MERGE_TASK = 1_000_000
_TALLY = "_tally.json"

_log = logging.getLogger(__name__)


def is_end_marker(ts: Column | str = "ts") -> Column:
    """Return whether a timestamp belongs to an end-of-input marker or a result derived from one."""
    return F.unix_micros(ts) >= _END_MARKERS[0]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False)
class StreamInput:
    """A named stream of `rows`, a transform to timestamped `events`, and side outputs written in the same pass."""

    name: str
    rows: DataFrame
    events: Transform = unchanged
    side_outputs: Mapping[str, Transform] = field(default_factory=dict)


@dataclass(frozen=True)
class Ranges:
    """Settings for splitting a release into `at_least` ranges or more, each with up to roughly `max_events` events.

    The default limit is 250,000 events per shuffle partition. Events with the same timestamp stay in the same range.
    """

    max_events: int | None = None
    at_least: int = 1

    def count(self, spark: SparkSession, events: int) -> int:
        limit = self.max_events or _EVENTS_PER_PARTITION * get_shuffle_partitions(spark)
        return max(self.at_least, math.ceil(events / limit))


@dataclass(frozen=True)
class BatchStats:
    """Statistics for a set of an input's micro-batches. Timestamps are epoch microseconds.

    `rows` counts the input rows, `kept` the events that passed the job's filter, and `late` the kept events that
    arrived behind the watermark. `first_due` is the earliest watermark at which a kept event is late, and `latest`
    is the maximum event time.
    """

    batches: int = 0
    rows: int = 0
    kept: int = 0
    late: int = 0
    first_due: int | None = None
    latest: int | None = None

    def __add__(self, other: BatchStats) -> BatchStats:
        counts = (
            getattr(self, name) + getattr(other, name)
            for name in ("batches", "rows", "kept", "late")
        )
        first_due = min({self.first_due, other.first_due} - {None}, default=None)
        return BatchStats(
            *counts, first_due, max({self.latest, other.latest} - {None}, default=None)
        )


@dataclass(frozen=True)
class InputProgress:
    """An input's totals since the job first started, and the watermark derived from its released events."""

    released: BatchStats
    waiting: BatchStats
    watermark: int | None


@dataclass(frozen=True, eq=False)
class _InputPipeline:
    """The ingestion settings and event schema of one input."""

    source: StreamInput
    delay: str
    keep: Column
    due: Column
    condense: Transform
    schema: StructType


class IngestionManager:
    """Manages the staging area and inboxes of one job. `store` writes a numbered batch to one of the job's outputs."""

    def __init__(
        self, spark: SparkSession, folder: Folder, ranges: Ranges, store: OutputWriter
    ):
        self._spark = spark
        self._folder = folder
        self._releases = folder / "releases"
        self._ranges = ranges
        self._store = store
        self._lines: dict[str, _InputPipeline] = {}
        # Sources are staged in separate threads, which must not read a release while it is being replaced.
        self._replacing = threading.Lock()
        # Folders that this instance created and is responsible for deleting.
        self._own_batches: dict[str, Folder] = {}
        self._own_release: Folder | None = None
        self._own_deliveries: list[Folder] = []

    def add(
        self,
        source: StreamInput,
        delay: str,
        keep: Column,
        due: Column,
        pre_aggregate: Transform,
    ) -> DataFrame:
        """Register an input and return its ordered, watermarked stream. See `StreamJob.watermarked`."""
        events = source.events(source.rows)
        self._lines[source.name] = _InputPipeline(
            source, delay, keep, due, pre_aggregate, events.schema
        )
        inbox = self._folder / "inbox" / source.name
        inbox.create()
        reader = self._spark.readStream.schema(
            pre_aggregate(events).withColumn("_clock", F.lit(True)).schema
        )
        watermarked_df = (
            reader.option("recursiveFileLookup", True)
            .parquet(inbox.path)
            .withWatermark("ts", delay)
        )
        # This filter references `ts`, so Spark does not push it down below the watermark.
        return watermarked_df.filter(F.isnull("_clock") | is_end_marker()).drop(
            "_clock"
        )

    def stage(self, name: str, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its input's side outputs and the staging area, reading it only once."""
        pipeline = self._lines[name]
        target = self._batch(name, batch_id)
        if (
            target.exists()
            or batch_id < self._totals()[0].get(name, BatchStats()).batches
        ):
            return
        temp_folder = self._draft()
        row_observation = Observation()
        event_observation = Observation()
        metrics = alias_columns(
            kept=F.count_if(pipeline.keep),
            first_due=F.min(F.when(pipeline.keep, F.unix_micros(pipeline.due))),
            latest=F.max(F.unix_micros("ts")),
        )
        try:
            if pipeline.source.side_outputs:
                batch_df.persist()
            events = pipeline.source.events(
                batch_df.observe(row_observation, F.count("*").alias("rows"))
            )
            filtered_df = events.observe(event_observation, *metrics).filter(
                pipeline.keep
            )
            filtered_df.write.mode("append").option(
                "maxRecordsPerFile", _EVENTS_PER_PARTITION
            ).parquet(temp_folder.path)
            for output_name, transform in pipeline.source.side_outputs.items():
                self._store(
                    f"{output_name}/input={name}", transform(batch_df), batch_id
                )
        finally:
            batch_df.unpersist()
        temp_folder.put(
            _TALLY,
            json.dumps(
                asdict(
                    BatchStats(
                        batches=1, **row_observation.get, **event_observation.get
                    )
                )
            ),
        )
        self._own_batches[target.path] = temp_folder.move_to(target)

    def accounts(self) -> dict[str, InputProgress]:
        totals, ended = self._totals()
        progress_by_input = {}
        for name, pipeline in self._lines.items():
            released = totals.get(name, BatchStats())
            waiting = BatchStats()
            while (
                batch_folder := self._batch(name, released.batches + waiting.batches)
            ).exists():
                waiting += BatchStats(**json.loads(batch_folder.get(_TALLY)))
            watermark = released.latest
            if watermark is not None and not ended:
                watermark -= watermark % duration_to_micros(
                    "1 millisecond"
                ) + duration_to_micros(pipeline.delay)
            progress_by_input[name] = InputProgress(released, waiting, watermark)
        return progress_by_input

    def has_ended(self) -> bool:
        return self._totals()[1]

    def deliveries(self, end: bool = False) -> Iterator[None]:
        """Release the staged data and move it to the inboxes one range at a time. `end` marks the end of input.

        The caller must let the queries process each range before requesting the next.
        """
        yield from self._deliver()
        progress_by_input = self.accounts()
        if not self.has_ended() and (
            end
            or any(progress.waiting.batches for progress in progress_by_input.values())
        ):
            self._release(progress_by_input, end)
            yield from self._deliver()

    def clear_inboxes(self) -> None:
        """Delete the processed ranges. The queries must be stopped, since they continually list their inboxes."""
        while self._own_deliveries:
            self._own_deliveries.pop().discard()

    def _release(
        self, progress_by_input: Mapping[str, InputProgress], end: bool
    ) -> None:
        release_id = self._last_release() + 1
        temp_folder = self._draft()
        batches = {
            name: [
                self._batch(name, progress.released.batches + offset)
                for offset in range(progress.waiting.batches)
            ]
            for name, progress in progress_by_input.items()
        }
        n_events = sum(progress.waiting.kept for progress in progress_by_input.values())
        session = _get_sized_session(self._spark, n_events)
        staged_dfs = {
            name: session.read.schema(self._lines[name].schema).parquet(
                *(batch.path for batch in folders)
            )
            for name, folders in batches.items()
            if folders or end
        }
        boundaries = self._cuts(list(staged_dfs.values()), n_events)
        totals = {
            name: progress.released + progress.waiting
            for name, progress in progress_by_input.items()
        }
        for name, events in staged_dfs.items():
            n_late = self._set_aside_late(
                name, events, progress_by_input[name], release_id
            )
            totals[name] = replace(totals[name], late=totals[name].late + n_late)
            max_ts = totals[name].latest or 0
            heartbeats = (
                [*boundaries, *_END_MARKERS]
                if end
                else [*(ts for ts in boundaries if ts < max_ts), max_ts]
            )
            _write_ranges(
                self._lines[name].condense(events),
                heartbeats,
                boundaries,
                n_events,
                temp_folder / name,
            )

        temp_folder.put(
            _TALLY,
            json.dumps(
                {
                    "ended": end,
                    "inputs": {name: asdict(totals[name]) for name in totals},
                }
            ),
        )
        superseded = [
            self._own_batches.pop(batch.path, None)
            for folders in batches.values()
            for batch in folders
        ]
        superseded.append(self._own_release)
        with self._replacing:
            self._own_release = temp_folder.move_to(self._releases / str(release_id))
        for folder in filter(None, superseded):
            folder.discard()

    def _cuts(self, staged_dfs: Sequence[DataFrame], n_events: int) -> list[int]:
        """Return the inclusive upper bounds of all ranges but the last. They affect micro-batch size, never results."""
        n_ranges = self._ranges.count(self._spark, n_events)
        if n_ranges == 1 or not n_events:
            return []
        times_df = reduce(
            DataFrame.union,
            (events.select(F.unix_micros("ts").alias("time")) for events in staged_dfs),
        )
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        return sorted(
            set(
                times_df.agg(
                    F.percentile_approx("time", quantiles, accuracy=20 * n_ranges)
                ).first()[0]
            )
        )

    def _set_aside_late(
        self, name: str, events: DataFrame, progress: InputProgress, release_id: int
    ) -> int:
        """Copy events that arrived behind the watermark to the `late` output and return their count."""
        first_due = progress.waiting.first_due
        watermark = progress.watermark
        if first_due is None or watermark is None or first_due > watermark:
            return 0
        late_df = events.filter(F.unix_micros(self._lines[name].due) <= watermark)
        observation = Observation()
        self._store(
            f"late/{name}",
            late_df.observe(observation, F.count("*").alias("late")),
            release_id,
        )
        _log.warning(
            "events that came too late, now kept in the output late/%s: %d",
            name,
            observation.get["late"],
        )
        return observation.get["late"]

    def _deliver(self) -> Iterator[None]:
        """Move the latest release's remaining ranges to the inboxes. Ranges from an earlier run are never deleted."""
        release_id = self._last_release()
        release_folder = self._releases / str(release_id)
        entries = {name: set((release_folder / name).names()) for name in self._lines}
        partitions = {
            entry
            for names in entries.values()
            for entry in names
            if entry.startswith("range=")
        }
        for range_id in sorted(
            int(partition.removeprefix("range=")) for partition in partitions
        ):
            partition, target_folders = f"range={range_id}", []
            for name in (name for name in entries if partition in entries[name]):
                target_folders.append(
                    self._folder / "inbox" / name / f"{release_id}-{range_id}"
                )
                target_folders[-1].create()
                (release_folder / name / partition).move_to(
                    target_folders[-1] / "events"
                )
            yield
            if self._own_release is not None:
                self._own_deliveries += target_folders

    def _totals(self) -> tuple[dict[str, BatchStats], bool]:
        """Return the released totals per input, and whether the end of input has been reached."""
        with self._replacing:
            release_id = self._last_release()
            if release_id < 0:
                return {}, False
            metadata = json.loads((self._releases / str(release_id)).get(_TALLY))
        return {
            name: BatchStats(**stats) for name, stats in metadata["inputs"].items()
        }, metadata["ended"]

    def _last_release(self) -> int:
        return max(map(int, self._releases.names()), default=-1)

    def _batch(self, name: str, batch_id: int) -> Folder:
        return self._folder / f"staged/{name}/{batch_id}"

    def _draft(self) -> Folder:
        temp_folder = self._folder / f"drafts/{uuid.uuid4().hex}"
        temp_folder.create()
        return temp_folder


def _get_sized_session(spark: SparkSession, n_events: int) -> SparkSession:
    """Return a session whose read and shuffle parallelism scales with `n_events`, keeping task size bounded."""
    n_tasks = math.ceil(n_events / _EVENTS_PER_MERGE_TASK)
    if n_tasks <= 1:
        return spark
    n_partitions = str(max(n_tasks, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": n_partitions,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


def _write_ranges(
    rows: DataFrame,
    clock: Sequence[int],
    cuts: Sequence[int],
    n_events: int,
    folder: Folder,
) -> None:
    """Write rows partitioned by `range`. Heartbeat rows at the `clock` times advance the watermark without events."""
    times_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(clock))).alias("time")
    )
    heartbeats_df = times_df.select(
        *alias_columns(ts=F.timestamp_micros("time"), _clock=F.lit(True))
    )
    rows = rows.unionByName(heartbeats_df, allowMissingColumns=True)
    ranges_df = rows.withColumn(
        "range", _count_boundaries_before(F.unix_micros("ts"), cuts)
    )
    writer = (
        _repartition_for_write(ranges_df, len(cuts) + 1, n_events)
        if cuts
        else ranges_df
    ).write.partitionBy("range")
    # These rows compress so well that splitting files by byte size would assign millions of them to one task.
    writer.option("maxRecordsPerFile", _EVENTS_PER_PARTITION).parquet(folder.path)


def _repartition_for_write(rows: DataFrame, n_ranges: int, n_events: int) -> DataFrame:
    """Repartition each `range` into one task per expected output file, since a task sorts all the rows it writes."""
    tasks_per_range = math.ceil(n_events / n_ranges / _EVENTS_PER_PARTITION)
    # Salt with the source partition ID to avoid skew when many events share a timestamp.
    task_id = F.col("range") * tasks_per_range + F.pmod(
        F.hash("ts").cast("long") + F.spark_partition_id(), F.lit(tasks_per_range)
    )
    repartitioned_df = (
        rows.withColumn("_task", task_id.cast("int"))
        .repartitionById(n_ranges * tasks_per_range, "_task")
        .drop("_task")
    )
    # This replaces the writer's own sort. Sorting by time lets readers skip to the last events of a range.
    return repartitioned_df.sortWithinPartitions("range", "ts")


def _count_boundaries_before(
    event_time: Column, cuts: Sequence[int], offset: int = 0
) -> Column:
    if not cuts:
        return F.lit(offset)
    mid = len(cuts) // 2
    upper_count = _count_boundaries_before(
        event_time, cuts[mid + 1 :], offset + mid + 1
    )
    return F.when(event_time > cuts[mid], upper_count).otherwise(
        _count_boundaries_before(event_time, cuts[:mid], offset)
    )
