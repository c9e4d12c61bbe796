from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, settings
from tidewatch.functions import fields, times
from tidewatch.functions.text import record_text


def evaluate(spark, function, values, data_type="STRING"):
    df = make_df(spark, enumerate(values), f"i INT, value {data_type}")
    return [
        row.result
        for row in sorted(
            df.select("i", function(F.col("value")).alias("result")).collect()
        )
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    ):
        yield


def test_duration_to_micros():
    assert [
        times.duration_to_micros(text)
        for text in ("1 millisecond", "0 seconds", "5 Minutes")
    ] == [1_000, 0, 300_000_000]


@pytest.mark.parametrize(
    "text", ["", "5", "minutes", "-1 second", "1.5 hours", "1 month"]
)
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="expected a duration"):
        times.duration_to_micros(text)


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    values = [-11, -10, -1, 0, 9, 10, 2**62 + 9]
    assert evaluate(
        spark, lambda value: times.floor_div(value, 10), values, "BIGINT"
    ) == [v // 10 for v in values]


def test_epoch_range_validation(spark):
    values = [None, -1, 0, 1, 9_999_999_999, 10_000_000_000]
    assert evaluate(spark, times.is_usable_epoch, values, "BIGINT") == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]


def test_utc_conversions_ignore_session_time_zone(spark, either_mode):
    def to_utc_fields(millis):
        ts = times.from_epoch(millis, "millisecond")
        return F.struct(
            times.format_utc_timestamp(ts), times.utc_date(ts), times.utc_hour(ts)
        )

    assert evaluate(
        spark, to_utc_fields, [1_511_658_300_000, 1_511_654_399_999], "BIGINT"
    ) == [
        ("2017-11-26 01:05:00.0", date(2017, 11, 26), 1),
        ("2017-11-25 23:59:59.999", date(2017, 11, 25), 23),
    ]


def test_slot_end_is_exclusive(spark):
    ends = evaluate(
        spark,
        lambda ts: times.slot_end(ts, "5 minutes"),
        [at(0), at(299.999), at(300)],
        "TIMESTAMP",
    )
    assert ends == [at(300), at(300), at(600)]


def test_split_fields_keeps_empty_fields_and_uses_literal_separator(spark):
    assert evaluate(
        spark, lambda line: fields.split_fields(line, "|"), ["a||b|", None]
    ) == [["a", "", "b", ""], None]
    assert evaluate(
        spark, lambda line: fields.split_fields(line, " ", 2), ["a b c d"]
    ) == [["a", "b", "c d"]]


def test_strict_integer_parsing(spark, either_mode):
    valid = {"7": 7, "+7": 7, "007": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "7L",
        "７",
        "+",
        "9223372036854775808",
    ]
    assert evaluate(spark, fields.strict_integer, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_log_time_parsing(spark, either_mode):
    valid = {
        "17/05/2015:12:05:03": datetime(2015, 5, 17, 12, 5, 3),
        "29/2/2024:0:0:0": datetime(2024, 2, 29),
        "31/12/2285:23:59:59": datetime(2285, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "-",
        "29/2/2023:0:0:0",
        "1/13/2024:0:0:0",
        "1/1/2024:24:0:0",
        "1/1/2024:0:0:60",
        "1/1/1970:0:0:1",
    ]
    assert evaluate(spark, fields.log_time, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_zone_offset_parsing(spark, either_mode):
    zones = ["+0800", "-0330", "+0000", "+1500", "+0060", "UTC", None]
    assert evaluate(spark, fields.zone_offset_seconds, zones) == [
        28_800,
        -12_600,
        0,
        None,
        None,
        None,
        None,
    ]


def test_extract_json_integer(spark, either_mode):
    documents = [
        '{"k": -3}',
        '{"k": "3"}',
        '{"k": 3.0}',
        '{"k": 3} x',
        '[{"k": 3}]',
        '{"j": {"k": 3}}',
        None,
    ]
    assert (
        evaluate(spark, lambda text: fields.extract_json_integer(text, "k"), documents)
        == [-3] + [None] * 6
    )


def test_extract_json_integer_rejects_trailing_content_and_truncated_json(
    spark, either_mode
):
    # Synthetic documents, most of them intentionally malformed.
    documents = [
        '{"k":5} \n',
        '{"k":5}],"complete":true}',
        '{"k":5}}',
        '{"k":5}{"k":5}',
        '{"k":5,"j":{}',
        "",
    ]
    assert (
        evaluate(spark, lambda text: fields.extract_json_integer(text, "k"), documents)
        == [5] + [None] * 5
    )


def test_record_text_renders_nulls_as_text(spark):
    texts = evaluate(spark, lambda ip: record_text("Event", F.lit(1), ip), ["a", None])
    assert texts == ["Event(1,a)", "Event(1,null)"]
