"""Streaming detectors that depend on per-key event order.

A per-key stateful function would send all events for a hot key through one Python task. Instead, events are
buffered in a table, and a streaming aggregation on their timestamps identifies those the watermark has passed.
Each micro-batch thus finalizes the next span of event time and runs the batch operators on it.
The few rows that later spans still need are kept in a small state table.

Events that arrive behind the watermark are excluded. The job writes them to its `late` output.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewatch.functions.times import subtract_duration, later, slot_end
from tidewatch.operators.bursts import bursts, ticks
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import (
    Pattern,
    attempts,
    last_following_event,
    matches,
)
from tidewatch.operators.time_joins import with_trailing_count
from tidewatch.session import materialize, temporary_tables
from tidewatch.streaming.carry import BatchStateStore
from tidewatch.streaming.job import BatchHandler, StreamJob


class EventTimeSpan(NamedTuple):
    """The event-time range finalized by a micro-batch. The input is complete up to and including `last`."""

    first: Column
    last: Column

    def recent(self, duration: str) -> Column:
        """Return the filter `ts > last - duration` in a form that supports predicate pushdown."""
        return F.col("ts") > subtract_duration(self.last, duration)


@dataclass(frozen=True, eq=False)
class Detector(ABC):
    """An analysis that runs incrementally over event-time spans. Its `keys` are never null in a real event."""

    keys: Sequence[str]

    def wake_up_at(self) -> Column | None:
        """Return when an event's timer fires, if it sets one, so that timeouts also fire on a quiet stream."""
        return None

    def longest_wait(self) -> str:
        """Return the maximum delay between an event and its timer."""
        return "0 seconds"

    def timed(self, events: DataFrame) -> DataFrame:
        """Return the events with `ts` set to the time the watermark must pass before each is processed."""
        return events

    def hold(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate the events from `timed` for detection, grouping by columns that include `ts`."""
        return events.groupBy(*events.columns).count().drop("count")

    @abstractmethod
    def find(
        self, df: DataFrame, span: EventTimeSpan, unaggregated_df: DataFrame
    ) -> DataFrame:
        """Return detections from the previous state and newly finalized rows. Those marked `due` are emitted now.

        Each pass over `df` recomputes the aggregation. `unaggregated_df` has the same keys and timestamps
        and costs only a scan.
        """

    @abstractmethod
    def carry(
        self, df: DataFrame, detections: DataFrame, span: EventTimeSpan
    ) -> DataFrame:
        """Return the rows to keep as state for the next span, with the schema that `hold` returns."""


@dataclass(frozen=True, eq=False)
class BurstDetector(Detector):
    """Emits each burst from `bursts.bursts` once its horizon has passed."""

    horizon: str

    def wake_up_at(self) -> Column:
        return later("ts", self.horizon)

    def longest_wait(self) -> str:
        return self.horizon

    def hold(self, events: DataFrame) -> DataFrame:
        return ticks(events, self.keys)

    def find(
        self, df: DataFrame, span: EventTimeSpan, unaggregated_df: DataFrame
    ) -> DataFrame:
        # The output of `ticks` is read several times, so materialize it to avoid recomputing the aggregation.
        return bursts(materialize(df), self.keys, self.horizon).withColumn(
            "due", self.wake_up_at() <= span.last
        )

    def carry(
        self, df: DataFrame, detections: DataFrame, span: EventTimeSpan
    ) -> DataFrame:
        return detections.filter(~F.col("due")).drop("due")


@dataclass(frozen=True, eq=False)
class SequenceMatchDetector(Detector):
    """Emits each match from `sequences.matches` when its last event is processed."""

    pattern: Pattern

    def __post_init__(self) -> None:
        if self.pattern.within is None:
            raise ValueError("a pattern on a stream needs a time bound")

    def find(
        self, df: DataFrame, span: EventTimeSpan, unaggregated_df: DataFrame
    ) -> DataFrame:
        return matches(df, self.keys, self.pattern, like=unaggregated_df).withColumn(
            "due", last_following_event()["ts"] >= span.first
        )

    def carry(
        self, df: DataFrame, detections: DataFrame, span: EventTimeSpan
    ) -> DataFrame:
        return df.filter(span.recent(self.pattern.within))


@dataclass(frozen=True, eq=False)
class OutcomeDetector(Detector):
    """Emits each attempt from `sequences.attempts` when a follow-up event matches it or it times out."""

    pattern: Pattern

    def __post_init__(self) -> None:
        if (
            self.pattern.within is None
            or self.pattern.times > 1
            or self.pattern.adjacent
        ):
            raise ValueError(
                "outcomes need a pattern with a time bound and one follower that may come later"
            )

    def wake_up_at(self) -> Column:
        return F.when(self.pattern.begin, later("ts", self.pattern.within))

    def longest_wait(self) -> str:
        return self.pattern.within

    def find(
        self, df: DataFrame, span: EventTimeSpan, unaggregated_df: DataFrame
    ) -> DataFrame:
        is_resolved = F.col("matched") | (F.col("deadline") <= span.last)
        return attempts(df, self.keys, self.pattern, like=unaggregated_df).withColumn(
            "due", is_resolved
        )

    def carry(
        self, df: DataFrame, detections: DataFrame, span: EventTimeSpan
    ) -> DataFrame:
        return detections.filter(~F.col("due")).select(*self.keys, "begin.*")


@dataclass(frozen=True, eq=False)
class TrailingCountDetector(Detector):
    """Emits each event that has a `seq` with a trailing-window count of the events whose `seq` is null.

    See `time_joins.with_trailing_count`. The emitted events' timestamps and `length` must be whole seconds,
    so that the counted events can be pre-aggregated to one count per key and second.
    """

    length: str

    def timed(self, events: DataFrame) -> DataFrame:
        end_of_second = subtract_duration(slot_end("ts", "1 second"), "1 microsecond")
        bucketed_ts = F.when(all_not_null("seq"), F.col("ts")).otherwise(end_of_second)
        bucketed_df = events.withColumns(
            {"exact": F.unix_micros("ts"), "ts": bucketed_ts}
        )
        return _propagate_watermark(events, bucketed_df)

    def hold(self, events: DataFrame) -> DataFrame:
        groups = events.groupBy(*events.drop("exact").columns)
        return groups.agg(
            *alias_columns(cnt=F.count("*"), last_ts=F.timestamp_micros(F.max("exact")))
        )

    def find(
        self, df: DataFrame, span: EventTimeSpan, unaggregated_df: DataFrame
    ) -> DataFrame:
        counts_df = with_trailing_count(
            df, ~all_not_null("seq"), self.keys, self.length, like=unaggregated_df
        )
        return counts_df.withColumn("due", F.lit(True))

    def carry(
        self, df: DataFrame, detections: DataFrame, span: EventTimeSpan
    ) -> DataFrame:
        return df.filter(~all_not_null("seq") & span.recent(self.length))


def add_detector(
    job: StreamJob,
    name: str,
    events: DataFrame,
    detector: Detector,
    handler: BatchHandler,
) -> None:
    """Run a detector on events from `job.watermarked` and pass each detection to `handler` when it is due."""
    event_buffer = BatchStateStore(job.folder / "_waiting" / name)
    state_store = BatchStateStore(job.folder / "_carried" / name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        bounds = alias_columns(first=F.min("_passed"), last=F.max("_passed"))
        buffered_df = event_buffer.take_in(
            batch_df.observe(observation, *bounds), batch_id
        ).drop("_passed")
        should_retain = all_not_null("ts")
        if observation.get["first"] is not None:
            span = EventTimeSpan(
                **{
                    bound: F.timestamp_micros(F.lit(value))
                    for bound, value in observation.get.items()
                }
            )
            process_span(
                buffered_df.filter(
                    F.col("ts").between(*span) & all_not_null(*detector.keys)
                ),
                span,
                batch_id,
            )
            # Retain an event while its timer is pending. Later spans start after it, so it is not reprocessed.
            should_retain = span.recent(detector.longest_wait())
        event_buffer.pass_on(batch_df, batch_id, should_retain)

    def process_span(
        finalized_df: DataFrame, span: EventTimeSpan, batch_id: int
    ) -> None:
        with temporary_tables() as cleanup:
            aggregated_df = state_store.joined_with(
                detector.hold(finalized_df), batch_id
            )
            detections = detector.find(
                aggregated_df, span, state_store.joined_with(finalized_df, batch_id)
            ).persist()
            cleanup.callback(detections.unpersist)
            handler(detections.filter("due").drop("due"), batch_id)
            state_store.save(detector.carry(aggregated_df, detections, span), batch_id)

    def count_pending_rows(watermark: Column) -> int:
        buffered_df = _with_timer_rows(
            job.spark.read.parquet(event_buffer.latest()).drop("_passed"),
            detector.wake_up_at(),
        )
        return detector.hold(buffered_df.filter(F.col("ts") > watermark)).count()

    timestamped_df = detector.timed(events)
    with_timers_df = _with_timer_rows(timestamped_df, detector.wake_up_at())
    # This aggregation emits each timestamp once, when the watermark passes it, and excludes late events.
    finalized_times_df = (
        with_timers_df.groupBy("ts")
        .count()
        .select(F.unix_micros("ts").alias("_passed"))
    )
    job.for_each_batch(
        name,
        timestamped_df.unionByName(finalized_times_df, allowMissingColumns=True),
        process_batch,
        count_pending=count_pending_rows,
    )


def _with_timer_rows(events: DataFrame, timer_ts: Column | None) -> DataFrame:
    """Add a row with only `ts` set for each timer. It waits for the watermark like an event but cannot advance it."""
    if timer_ts is None:
        return events
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in events.schema
    )
    event_and_timer = F.array(
        F.struct(*events.columns), F.struct(*null_columns).withField("ts", timer_ts)
    )
    return _propagate_watermark(
        events, events.select(F.inline(event_and_timer)).filter(all_not_null("ts"))
    )


def _propagate_watermark(events: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Copy the watermark metadata to a recomputed `ts`. Spark uses it to identify the event-time column."""
    return derived_df.withMetadata("ts", events.schema["ts"].metadata)
