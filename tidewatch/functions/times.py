"""Duration and event-time helpers.

All calculations are epoch-based, so results are independent of the session time zone.
Durations use Spark's interval notation, such as "5 minutes".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger values are assumed to be in the wrong unit, such as milliseconds instead of seconds.
MAX_EPOCH_SECONDS = 9_999_999_999

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_to_micros(duration: str) -> int:
    """Convert a duration string to microseconds."""
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().removesuffix("s")
    if not amount.isdecimal() or unit not in _UNIT_MICROS:
        raise ValueError(f"expected a duration such as '5 minutes', got {duration!r}")
    return int(amount) * _UNIT_MICROS[unit]


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def from_epoch(value: Column, unit: str = "second") -> Column:
    """Convert an epoch value in the given `unit` to a timestamp."""
    return F.timestamp_micros(value.cast("long") * _UNIT_MICROS[unit])


def is_usable_epoch(value: Column, unit: str = "second") -> Column:
    """Check that an epoch value is a valid event time: non-null, positive and in range for `unit`."""
    units_per_second = _UNIT_MICROS["second"] // _UNIT_MICROS[unit]
    return (
        value.isNotNull()
        & (value > 0)
        & (value < (MAX_EPOCH_SECONDS + 1) * units_per_second)
    )


def later(ts: Column | str, duration: str) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + duration_to_micros(duration))


def subtract_duration(ts: Column | str, duration: str) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - duration_to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), _UNIT_MICROS["second"])


def time_slot_index(ts: Column | str, slot_duration: str) -> Column:
    """Return the index of the time slot (epoch-aligned tumbling window) containing `ts`."""
    return floor_div(F.unix_micros(ts), duration_to_micros(slot_duration))


def slot_end(ts: Column | str, slot_duration: str) -> Column:
    """Return the exclusive end of the time slot containing `ts`."""
    return F.timestamp_micros(
        (time_slot_index(ts, slot_duration) + 1) * duration_to_micros(slot_duration)
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(time_slot_index(ts, "1 day").cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(time_slot_index(ts, "1 hour"), F.lit(24))


def format_utc_timestamp(ts: Column | str) -> Column:
    """UTC time with as many decimals as it needs and at least one: `2017-11-26 01:05:00.0`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    formatted = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
    return F.when(formatted.contains("."), formatted).otherwise(
        F.concat(formatted, F.lit(".0"))
    )
