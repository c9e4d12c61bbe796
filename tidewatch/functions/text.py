"""Text formatting of rankings and alerts for console output and line-oriented consumers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.times import format_utc_timestamp

# Ranking report templates. The Chinese labels mean "time", "item ID" and "views".
REPORT_SEPARATOR = "=" * 36 + "\n"
REPORT_HEADER = "时间：%s\n"
REPORT_LINE = "No%s:  商品ID=%s  浏览量=%s\n"


def format_ranking(ts: Column, entries: Column) -> Column:
    """Format a report block from a timestamp and an array of structs with fields `rnk`, `key` and `cnt`."""
    lines = F.transform(
        entries,
        lambda entry: F.format_string(REPORT_LINE, entry.rnk, entry.key, entry.cnt),
    )
    return F.concat(
        F.lit(REPORT_SEPARATOR),
        F.format_string(REPORT_HEADER, format_utc_timestamp(ts)),
        F.array_join(lines, ""),
        F.lit(REPORT_SEPARATOR + "\n"),
    )


def record_text(name: str, *values: Column | str) -> Column:
    """Format values as `Name(a,b,c)`, rendering nulls as `null`. An empty name produces a plain tuple."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    string_columns = (
        F.coalesce(column.cast("string"), F.lit("null")) for column in columns
    )
    return F.concat(F.lit(f"{name}("), F.concat_ws(",", *string_columns), F.lit(")"))
