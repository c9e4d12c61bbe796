"""Tests for detector read/write amplification and edge-case handling. All events are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import write_table
from tests.support import (
    T0,
    make_event_rows,
    assert_matches_sql,
    at,
    make_request_rows,
    rows_of,
)
from tests.test_streaming import StreamHarness
from tidewatch.jobs import live
from tidewatch.queries import streams, streams_sql
from tidewatch.sources.tables import LOGIN_EVENTS, ORDER_EVENTS, WEB_REQUESTS

N_EVENTS = 6_000


@pytest.fixture
def small_pages(spark):
    """Limit rows per Parquet page so a few thousand rows span as many pages as a full-size file."""
    conf = spark._jsc.hadoopConfiguration()
    conf.set("parquet.page.row.count.limit", "200")
    yield
    conf.unset("parquet.page.row.count.limit")


def test_alert_feed_does_not_copy_a_range_or_rescan_it_for_its_upper_bound(
    spark, tmp_path, small_pages, rows_moved
):
    logins = [
        (second // 20, "a", "fail" if second % 20 < 5 else "success", second)
        for second in range(N_EVENTS)
    ]
    orders = [
        (step // 2 + step // 1_001, ("create", "pay")[step % 2], 30 * step)
        for step in range(N_EVENTS)
    ]
    write_table(tmp_path, LOGIN_EVENTS, make_event_rows(logins[1::2] + logins[::2]))
    data_dir = write_table(
        tmp_path, ORDER_EVENTS, make_event_rows(orders[1::2] + orders[::2])
    )
    alerts_df = streams.alert_feed_stream(spark, data_dir)
    io_counts = rows_moved()
    # Each event is read five times before reaching its buffer table, which is then read twice.
    assert 2 * N_EVENTS <= io_counts["read"] < 7.5 * 2 * N_EVENTS
    # Each event is staged, written to a range and buffered, and each event time is recorded once it has passed.
    assert io_counts["written"] < 4.5 * 2 * N_EVENTS
    assert assert_matches_sql(alerts_df, streams_sql.ALERT_FEED_STREAM, data_dir) > 0


def test_alert_feed_handles_duplicate_null_and_late_rows(spark, tmp_path):
    failures = make_event_rows((1, None, "fail", second) for second in range(5))
    orders = make_event_rows(
        [
            (1, "create", 0),
            (None, "create", 0),
            (2, "create", 1),
            (2, "pay", 2),
            (3, None, 10),
        ]
    )
    harness = StreamHarness(spark, tmp_path)
    harness.add(live.watch_alerts, LOGIN_EVENTS, ORDER_EVENTS)
    harness.deliver(
        LOGIN_EVENTS,
        failures[:4] * 2 + [(9, None, "a", "fail", T0), (10, 1, "a", "fail", None)],
    )
    harness.catch_up_with(ORDER_EVENTS, orders * 2)
    harness.deliver(LOGIN_EVENTS, failures[3:] + [(11, 1, "a", "success", T0)])
    harness.deliver(ORDER_EVENTS, [(5, 1, "pay", T0 + 1), (0, 4, "create", T0 + 20)])
    job = harness.job()
    job.finish()
    assert rows_of(job.output("alerts"), "kind", "seq", "subject_id", "alert_ts") == [
        ("login_failures", 0, 1, at(4)),
        ("order_timeout", 0, 1, at(900)),
        ("order_timeout", 0, 4, at(920)),
    ]
    schemas = (
        pq.read_metadata(file).schema
        for file in tmp_path.glob("job/alerts/**/*.parquet")
    )
    assert {
        schema.column(schema.names.index("alert_ts")).physical_type
        for schema in schemas
    } == {"INT96"}


def test_failed_login_traffic_reads_both_inputs_in_the_same_passes(
    spark, tmp_path, small_pages, rows_moved
):
    logins = [
        (1, f"c{second % 7}", "fail", second) for second in range(0, N_EVENTS, 10)
    ]
    write_table(tmp_path, LOGIN_EVENTS, make_event_rows(logins))
    requests = [(f"c{second % 7}", "/", second) for second in range(N_EVENTS)]
    data_dir = write_table(
        tmp_path, WEB_REQUESTS, make_request_rows(requests[1::2] + requests[::2])
    )
    enriched_df = streams.failed_login_traffic_stream(spark, data_dir)
    io_counts = rows_moved()
    total_events = len(logins) + len(requests)
    assert total_events <= io_counts["read"] < 7.5 * total_events
    assert io_counts["written"] < 4.5 * total_events
    assert assert_matches_sql(
        enriched_df, streams_sql.FAILED_LOGIN_TRAFFIC_STREAM, data_dir
    ) == len(logins)


def test_failed_login_traffic_handles_duplicate_and_null_rows(spark, tmp_path, sliced):
    logins = make_event_rows(
        [
            (1, "a", "fail", 60),
            (None, "a", "fail", 61),
            (2, None, "fail", 60),
            (3, "", "fail", 60),
        ]
    )
    write_table(tmp_path, LOGIN_EVENTS, logins * 2 + [(0, 4, "a", "fail", T0 + 60)])
    requests = make_request_rows(
        [
            ("a", None, -0.001),
            ("a", "/", 0),
            ("a", "/", 59.999),
            ("a", "/", 60),
            (None, "/", 30),
        ]
    )
    enriched_df = streams.failed_login_traffic_stream(
        spark, write_table(tmp_path, WEB_REQUESTS, requests * 2)
    )
    assert rows_of(enriched_df) == [
        (0, 1, "a", at(60), 4, at(59.999)),
        (0, 4, "a", at(60), 4, at(59.999)),
        (1, None, "a", at(61), 4, at(60)),
        (3, 3, "", at(60), 0, None),
    ]
