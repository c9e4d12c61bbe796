"""Shuffle volume and edge case tests for the top pages of the most active clients. All requests are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.awkward_data import write_table
from tests.support import at, make_request_rows, requests, rows_of
from tidewatch.operators.windows import Windows
from tidewatch.plans import traffic
from tidewatch.sources.tables import WEB_REQUESTS


def test_scraper_urls_are_not_shuffled_once_per_window(spark, tmp_path, rows_moved):
    n_urls = 5_000
    data_dir = write_table(
        tmp_path,
        WEB_REQUESTS,
        make_request_rows(("a", f"/{page}", 0) for page in range(n_urls)),
    )
    top_pages_df = traffic.hot_client_top_pages(WEB_REQUESTS.events(spark, data_dir))
    assert rows_of(top_pages_df) == [
        (at(end), 1, "a", n_urls, n_urls, "/0", 1) for end in range(5, 61, 5)
    ]
    row_metrics = rows_moved()
    assert n_urls <= row_metrics["shuffled"] < 4 * n_urls
    assert row_metrics["read"] <= 2 * n_urls


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (25, 10), (10, 10)])
def test_matches_brute_force_with_null_empty_and_duplicate_requests(spark, size, slide):
    rng = random.Random(size)
    ips = ("a", "a", "b", "c", "", None)
    urls = ("/", "/a", "/A", "/é", "", None, None)
    rows = [(rng.choice(ips), rng.choice(urls), rng.randrange(400)) for _ in range(200)]
    rows += [("no urls", None, 200)] * 9 + [("alone", None, 900)]
    expected = []
    for start in range(-size * slide, 1_000, slide):
        window_rows = [
            (ip, url)
            for ip, url, second in rows * 2
            if ip is not None and start <= second < start + size
        ]
        for rank, (client, count) in enumerate(
            rank_by_count(ip for ip, _ in window_rows)[:3], 1
        ):
            pages = rank_by_count(
                url for ip, url in window_rows if ip == client and url is not None
            )
            expected.append(
                (
                    at(start + size),
                    rank,
                    client,
                    count,
                    len(pages),
                    *(pages[0] if pages else (None, 0)),
                )
            )
    duplicated_df = requests(spark, rows).union(requests(spark, rows))
    assert (
        rows_of(
            traffic.hot_client_top_pages(
                duplicated_df, Windows(f"{size} seconds", f"{slide} seconds")
            )
        )
        == expected
    )


def rank_by_count(values) -> list[tuple]:
    return sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
