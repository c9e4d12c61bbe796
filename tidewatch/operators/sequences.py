"""Per-key event pattern matching: one kind of event followed by another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later
from tidewatch.operators.timeline import Timeline, next_value, next_values


@dataclass(frozen=True, eq=False)
class Pattern:
    """A start event matching `begin`, followed by the next `times` events matching `then`.

    Other events in between are skipped. With `adjacent`, the first `then` event must immediately follow the
    start event. With `within`, the last `then` event must occur strictly less than that duration after the
    start event. Each start event opens an independent match attempt, so matches can overlap and share events.
    """

    begin: Column
    then: Column
    times: int = 1
    adjacent: bool = False
    within: str | None = None

    def __post_init__(self) -> None:
        if self.times < 1:
            raise ValueError(f"a pattern needs at least one follower, got {self.times}")

    def concerns(self) -> Column:
        """Return a predicate for events that can affect a match. Any event can break adjacency."""
        return F.lit(True) if self.adjacent else self.begin | self.then


def attempts(
    events: DataFrame,
    keys: Sequence[str],
    pattern: Pattern,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one match attempt per start event. Events are ordered by `ts`, then `seq`.

    Each row contains the keys and:

        begin      the start event, as a struct of its non-key columns
        next       up to `times` following `then` events in order, including any past the deadline
        deadline   the time at which the attempt expires, or null if there is no time limit
        matched    whether the attempt matched the full pattern

    If `events` is expensive to compute, pass `like` to detect hot keys from it instead. See `Timeline.of`.
    """
    events = events.filter(pattern.concerns())
    event = F.struct(*(name for name in events.columns if name not in keys))
    scans = {"next": next_values(F.when(pattern.then, event), pattern.times)}
    matched = F.size("next") == pattern.times
    if pattern.adjacent:
        scans["_adjacent"] = next_value(F.coalesce(pattern.then, F.lit(False)))
        matched &= F.col("_adjacent")
    deadline = F.lit(None).cast("timestamp")
    if pattern.within is not None:
        deadline = later("ts", pattern.within)
        matched &= last_following_event()["ts"] < deadline
    start_events = (
        Timeline.of(events, keys, like=like).scan(**scans).rows.filter(pattern.begin)
    )
    return start_events.select(
        *keys,
        event.alias("begin"),
        "next",
        deadline.alias("deadline"),
        matched.alias("matched"),
    )


def matches(
    events: DataFrame,
    keys: Sequence[str],
    pattern: Pattern,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the keys, `begin` and `next` of the attempts that matched the pattern."""
    return (
        attempts(events, keys, pattern, like)
        .filter("matched")
        .select(*keys, "begin", "next")
    )


def timeouts(events: DataFrame, keys: Sequence[str], pattern: Pattern) -> DataFrame:
    """Return the keys, `begin` and `deadline` of unmatched attempts, including those incomplete at end of input."""
    return (
        attempts(events, keys, pattern)
        .filter(~F.col("matched"))
        .select(*keys, "begin", "deadline")
    )


def first_following_event() -> Column:
    """Return the first event in an attempt's `next` array, or null if it is empty."""
    return F.get("next", 0)


def last_following_event() -> Column:
    """Return the last event in an attempt's `next` array, or null if it is empty."""
    return F.try_element_at("next", F.lit(-1))
