"""Example-based tests for the five main analyses."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    at,
    behavior,
    logins,
    order_events,
    requests,
    rows_of,
    make_lines_df,
)
from tidewatch.operators.ranking import format_ranking_reports
from tidewatch.plans import fraud, items, lateness, orders, shoppers, traffic
from tidewatch.plans import logins as login_plans
from tidewatch.sources import lines

VIEWS = [
    (1, 10, 100, "pv", 0),
    (2, 10, 100, "pv", 1),
    (3, 20, 100, "pv", 2),
    (4, 30, 200, "pv", 3),
    (5, 40, 200, "pv", 299),
    (6, 40, 200, "buy", 299),
    (7, 40, 200, "pv", 300),
]
LOG = [
    "10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "10.0.0.1 - - 17/05/2015:10:05:04 +0000 GET /b",
    "10.0.0.2 - - 17/05/2015:10:05:01 +0000 POST /b",
    "10.0.0.3 - - 17/05/2015:12:05:03 +0000 GET /a",
    "10.0.0.3 - - 17/05/2015:13:05:03 +0800 GET /a",
]


def make_login_sequence(user_id, outcomes, seconds):
    """Build one user's login rows from a string of outcomes (F for failure, S for success)."""
    event_types = {"F": "fail", "S": "success"}
    return [
        (user_id, f"ip{i}", event_types[outcome], second)
        for i, (outcome, second) in enumerate(zip(outcomes, seconds))
    ]


def test_hot_items(spark):
    rankings = [
        (300, [(10, 2), (20, 1), (30, 1)]),
        *((end, [(10, 2), (40, 2), (20, 1)]) for end in range(600, 3_601, 300)),
        (3_900, [(40, 1)]),
    ]
    assert rows_of(items.hot_items(behavior(spark, VIEWS))) == [
        (at(end), rank, *entry)
        for end, top_items in rankings
        for rank, entry in enumerate(top_items, 1)
    ]


def test_ranking_report_format(spark):
    reports_df = format_ranking_reports(
        items.hot_items(behavior(spark, VIEWS), n=2), "item_id"
    )
    assert rows_of(reports_df)[0][1] == (
        "====================================\n"
        "时间：2017-11-26 01:05:00.0\n"
        "No1:  商品ID=10  浏览量=2\n"
        "No2:  商品ID=20  浏览量=1\n"
        "====================================\n\n"
    )


@pytest.mark.parametrize(
    ("key", "leaders"), [("ip", ["10.0.0.1", "10.0.0.2"]), ("url", ["/b", "/a"])]
)
def test_hot_traffic(spark, key, leaders):
    rankings = rows_of(
        traffic.hot_traffic(
            lines.valid(lines.parse_access_log(make_lines_df(spark, LOG))), key
        )
    )
    first_window_end = datetime(2015, 5, 17, 10, 5, 5)
    assert len(rankings) == 48
    assert rankings[:2] == [
        (first_window_end, 1, leaders[0], 2),
        (first_window_end, 2, leaders[1], 1),
    ]


def test_burst_window_starts_at_earliest_event_time_and_is_not_extended(spark):
    seconds_by_user = {
        1: (0, 2),
        2: (0, 3),
        3: (0, 2, 4, 6),
        4: (0, 2, 3),
        5: (1, 0, 1),
    }
    events_df = logins(
        spark,
        [
            row
            for user_id, seconds in seconds_by_user.items()
            for row in make_login_sequence(user_id, "FFFF", seconds)
        ],
    )
    assert rows_of(
        login_plans.login_bursts(events_df), "user_id", "ts", "ip", "cnt"
    ) == [
        (1, at(0), "ip0", 2),
        (3, at(0), "ip0", 2),
        (3, at(4), "ip2", 2),
        (4, at(0), "ip0", 2),
        (5, at(0), "ip1", 3),
    ]


def test_bursts_include_successes_unless_filtered_by_event_type(spark):
    events_df = logins(spark, make_login_sequence(1, "SS", (0, 1)))
    alerts_df = login_plans.format_burst_alerts(login_plans.login_bursts(events_df))
    assert rows_of(alerts_df, "alert") == [("LoginEvent(1,ip0,success,1511658000)",)]
    assert rows_of(login_plans.login_bursts(events_df, event_type="fail")) == []


def test_only_first_two_failures_must_be_consecutive(spark):
    cases = [
        ("FFFFF", (0, 1, 2, 3, 9)),
        ("FFFFF", (0, 1, 2, 3, 10)),
        ("FFSFFF", range(6)),
        ("FSFFFF", range(6)),
        ("FFFFFF", range(6)),
    ]
    events_df = logins(
        spark,
        [
            row
            for user_id, case in enumerate(cases)
            for row in make_login_sequence(user_id, *case)
        ],
    )
    assert rows_of(
        login_plans.format_alert_messages(login_plans.alerts(events_df)), "alert"
    ) == [
        ("(0,ip0,ip1,fail)",),
        ("(2,ip0,ip1,fail)",),
        ("(4,ip0,ip1,fail)",),
        ("(4,ip1,ip2,fail)",),
    ]


@pytest.mark.parametrize(
    ("options", "first_ips"),
    [
        ({}, []),
        ({"within": "14 seconds"}, []),
        ({"within": "15 seconds"}, ["ip0"]),
        ({"repeats": 1}, ["ip1", "ip2", "ip3"]),
    ],
)
def test_failure_sequence_options(spark, options, first_ips):
    events_df = logins(
        spark,
        make_login_sequence(1, "FFFFF", (0, 11, 12, 13, 14))
        + make_login_sequence(2, "FS", (13, 13)),
    )
    assert rows_of(login_plans.alerts(events_df, **options), "begin.ip") == [
        (ip,) for ip in first_ips
    ]


def test_alerts_sharing_a_single_failure_merge_into_one_incident(spark):
    overlapping_rows = make_login_sequence(1, "F" * 9, (0, 0, 0, 0, 9, 18, 18, 18, 18))
    disjoint_rows = make_login_sequence(2, "F" * 10, [0] * 5 + [10] * 5)
    assert rows_of(
        login_plans.incidents(logins(spark, overlapping_rows + disjoint_rows)),
        "user_id",
        "n_matches",
        "n_failures",
    ) == [
        (1, 2, 9),
        (2, 1, 5),
        (2, 1, 5),
    ]


def test_successes_after_alert_breaks_timestamp_ties_by_arrival_order(spark):
    events_df = logins(
        spark, make_login_sequence(1, "FFFFSFSSS", (0, 0, 0, 0, 0, 0, 0, 899, 900))
    )
    assert rows_of(fraud.successes_after_alert(events_df), "seq") == [(6,), (7,)]


def test_order_timeouts(spark):
    cases = [
        ("create pay", (0, 899), ["success"]),
        ("create pay", (0, 900), ["timeout"]),
        ("create pay", (0, 0), ["success"]),
        ("pay create", (0, 0), ["timeout"]),
        ("pay create", (5, 0), ["success"]),
        ("create", (0,), ["timeout"]),
        ("pay", (0,), []),
        ("create modify pay", (0, 1, 2), ["success"]),
        ("create pay pay", (0, 1, 2), ["success"]),
        ("create create pay", (0, 1, 2), ["success", "success"]),
    ]
    events = [
        (order_id, *event)
        for order_id, (event_types, times, _) in enumerate(cases)
        for event in zip(event_types.split(), times)
    ]
    assert rows_of(
        orders.order_timeouts(order_events(spark, events)), "order_id", "status"
    ) == [
        (order_id, status)
        for order_id, (_, _, statuses) in enumerate(cases)
        for status in statuses
    ]


def test_window_closes_when_watermark_reaches_its_last_millisecond(spark):
    requests_df = requests(
        spark,
        [
            ("a", "/", 14.998),
            ("b", "/", 1),
            ("a", "/", 14.999),
            ("c", "/", 1),
            ("d", "/", 5),
        ],
    )
    assert rows_of(lateness.late_requests(requests_df), "ip", "windows_missed") == [
        ("b", 0),
        ("c", 1),
    ]


def test_session_ends_when_inactivity_equals_gap(spark):
    events_df = behavior(
        spark, [(1, 1, 1, "pv", second) for second in (0, 1_799, 3_599)]
    )
    assert rows_of(shoppers.sessions(events_df), "first_ts", "n_events") == [
        (at(0), 2),
        (at(3_599), 1),
    ]
