"""Strict parsers for text fields. Each returns null for invalid input."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.times import subtract_duration, from_epoch, utc_hour

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Access log timestamp format (dd/MM/yyyy:HH:mm:ss, leading zeros optional) and each component's valid range.
_LOG_TIME_PATTERN = (
    r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_LOG_TIME_RANGES = ((1, 31), (1, 12), (1971, 2285), (0, 23), (0, 59), (0, 59))
# UTC offset: a sign followed by HHMM, up to 14:59.
_ZONE_OFFSET_PATTERN = r"\A[+-](0[0-9]|1[0-4])[0-5][0-9]\z"
_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def split_fields(line: Column, separator: str, max_splits: int | None = None) -> Column:
    """Split on `separator`, preserving empty fields and treating quotes as ordinary characters.

    If `max_splits` is set, the text after that many fields is returned unsplit as the last element.
    """
    pattern = separator if separator.isspace() else re.escape(separator)
    return F.split(line, pattern, -1 if max_splits is None else max_splits + 1)


def strict_integer(text: Column, data_type: str = "long") -> Column:
    """Parse optionally signed ASCII digits that fit `data_type`. Unlike a plain cast, this rejects padding."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def log_time(text: Column) -> Column:
    """Parse a 24-hour access log timestamp as UTC. Invalid dates return null instead of rolling over."""
    # Plain arithmetic is several times faster here than Spark's timestamp parser or constructor.
    parts = F.split(F.replace(text, F.lit("/"), F.lit(":")), ":")
    numbers = (F.get(parts, i).try_cast("int") for i in range(len(_LOG_TIME_RANGES)))
    day, month, year, hour, minute, second = (
        F.when(number.between(*bounds), number)
        for number, bounds in zip(numbers, _LOG_TIME_RANGES)
    )
    first_of_month = F.make_date(year, month, F.lit(1))
    epoch_days = F.unix_date(first_of_month).cast("long") + day - 1
    is_valid = (day <= F.dayofmonth(F.last_day(first_of_month))) & text.rlike(
        _LOG_TIME_PATTERN
    )
    return from_epoch(
        F.when(is_valid, ((epoch_days * 24 + hour) * 60 + minute) * 60 + second)
    )


def noon_as_midnight(ts: Column) -> Column:
    """Map hour 12 to hour 0, matching how a lenient 12-hour parser reads a 24-hour timestamp."""
    return F.when(utc_hour(ts) == 12, subtract_duration(ts, "12 hours")).otherwise(ts)


def zone_offset_seconds(text: Column) -> Column:
    """Parse an offset such as `+0800` or `-0330` into seconds ahead of UTC."""
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    hours = text.substr(2, 2).try_cast("int")
    minutes = text.substr(4, 2).try_cast("int")
    return F.when(
        text.rlike(_ZONE_OFFSET_PATTERN), sign * (hours * 3600 + minutes * 60)
    )


def extract_json_integer(document: Column, field_name: str) -> Column:
    """Extract a top-level field from a JSON object if it is an integer literal that fits in 64 bits."""

    def parse_json(text: Column) -> Column:
        return F.from_json(
            text,
            f"`{field_name}` BIGINT, {_CORRUPT_RECORD_COLUMN} STRING",
            _STRICT_JSON_OPTIONS,
        )

    # Spark ignores content after the first JSON value. Text that still parses without its last character has trailing content.
    text = F.btrim(document, F.lit(" \t\r\n"))
    parsed = parse_json(text)
    parsed_truncated = parse_json(F.left(text, F.length(text) - 1))
    return F.when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & parsed_truncated[_CORRUPT_RECORD_COLUMN].isNotNull(),
        parsed[field_name],
    )
