"""Compare approximate queries with exact results, including when key cardinality exceeds sketch capacity."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.awkward_data import write_table
from tests.support import T0, connect_duckdb, make_request_rows, rows_of
from tidewatch.queries import estimates, estimates_sql, items_sql, streams, streams_sql
from tidewatch.sources.tables import BEHAVIOR_EVENTS, ORDER_EVENTS, WEB_REQUESTS


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write high-cardinality tables: one period uniform over 30,000 keys, then one with a few heavy hitters."""
    folder = tmp_path_factory.mktemp("crowded")
    rng = random.Random(0)
    uniform = [(key, rng.randrange(600)) for key in range(30_000)]
    hot_keys = [
        key for key, count in enumerate((900, 420, 380, 330, 250)) for _ in range(count)
    ]
    skewed = [
        (key, 90_000 + rng.randrange(600))
        for key in (*hot_keys, *range(10_000, 40_000))
    ]
    events = rng.sample(uniform + skewed, len(uniform) + len(skewed))
    write_table(
        folder,
        BEHAVIOR_EVENTS,
        [(key, key, 1, "pv", T0 + second) for key, second in events],
    )
    write_table(
        folder,
        WEB_REQUESTS,
        make_request_rows((str(key), "/", second) for key, second in events),
    )
    order_events = [(order, "create", T0) for order in range(30_000)]
    order_events += [
        (order, "pay", T0 + rng.randrange(10**6)) for order in range(30_000)
    ]
    return write_table(
        folder, ORDER_EVENTS, [(seq, *event) for seq, event in enumerate(order_events)]
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "crowded_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(tables, sql):
    return connect_duckdb(tables).sql(sql).fetchall()


def assert_close_counts(pairs):
    errors = [
        (abs(estimate - exact_count), exact_count) for estimate, exact_count in pairs
    ]
    assert all(error <= max(3, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.99 * len(errors)


def test_hot_items(spark, tables):
    view_counts = defaultdict(dict)
    rankings = defaultdict(list)
    for item, end, cnt in exact(tables, items_sql.ITEM_WINDOW_COUNTS):
        view_counts[end][item] = cnt
    for end, rnk, item, estimate, total in rows_of(
        estimates.approx_hot_items(spark, tables)
    ):
        rankings[end].append((-estimate, item))
        assert (rnk, total) == (len(rankings[end]), sum(view_counts[end].values()))
        assert abs(estimate - view_counts[end][item]) <= 0.002 * total
    for end, counts in view_counts.items():
        top_items = {item for _, item in rankings[end]}
        assert rankings[end] == sorted(rankings[end])
        assert len(top_items) == len(rankings[end]) == min(3, len(counts))
        max_unranked_count = max(
            (cnt for item, cnt in counts.items() if item not in top_items), default=0
        )
        assert max_unranked_count - min(
            counts[item] for item in top_items
        ) <= 0.004 * sum(counts.values())


def test_heavy_clients(spark, tables):
    counts = {
        (end, ip): (cnt, total)
        for end, ip, cnt, total in exact(tables, estimates_sql.HOURLY_CLIENT_COUNTS)
    }
    actual = {
        (end, ip): rest
        for end, ip, *rest in rows_of(estimates.approx_heavy_clients(spark, tables))
    }
    assert {key for key, (cnt, total) in counts.items() if 100 * cnt >= total} <= set(
        actual
    )
    for key, (estimate, total) in actual.items():
        assert total == counts[key][1]
        assert counts[key][0] >= 0.008 * total
        assert abs(estimate - counts[key][0]) <= 0.002 * total
    assert actual


def test_payment_wait_quantiles(spark, tables):
    waits = dict(exact(tables, estimates_sql.HOURLY_WAITS))
    actual = rows_of(estimates.approx_payment_wait_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (end, len(values)) for end, values in waits.items()
    )
    for end, n_paid, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in waits[end]
            assert (
                sum(wait < value for wait in waits[end])
                <= (probability + 0.005) * n_paid
            )
            assert (
                sum(wait <= value for wait in waits[end])
                >= (probability - 0.005) * n_paid
            )


def test_category_reach(spark, tables):
    actual = rows_of(estimates.approx_category_reach(spark, tables))
    expected = sorted(exact(tables, estimates_sql.EXACT_CATEGORY_REACH))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        assert_close_counts(
            (approx_row[column], exact_row[column])
            for approx_row, exact_row in zip(actual, expected)
        )


def test_window_visitors(spark, tables):
    actual = rows_of(streams.approx_window_visitors_stream(spark, tables))
    expected = sorted(exact(tables, streams_sql.EXACT_WINDOW_VISITORS))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert_close_counts(
        (approx_row[2], exact_row[2]) for approx_row, exact_row in zip(actual, expected)
    )
