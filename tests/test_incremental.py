"""Test that incremental table merges are idempotent and recover from interruptions."""

from __future__ import annotations

import pytest

from tests.support import T0, at, behavior, rows_of, make_lines_df
from tidewatch.jobs.incremental import HotItemBoard, ViewCounts
from tidewatch.plans.items import hot_items
from tidewatch.sources.folders import Folder

MIDNIGHT_OFFSET_SECONDS = 23 * 3_600


def make_view_events(spark, views):
    return behavior(spark, [(1, item, 1, "pv", second) for item, second in views])


def make_view_lines(spark, views):
    return make_lines_df(
        spark, [f"1,{item},1,pv,{T0 + second}" for item, second in views]
    )


def inject_commit_failure(monkeypatch, table: str):
    original_put = Folder.put

    def failing_put(folder, name, text=""):
        if folder.path.endswith(f"{table}/_commits"):
            raise InterruptedError
        original_put(folder, name, text)

    monkeypatch.setattr(Folder, "put", failing_put)


def test_merge_recovers_from_failed_commit_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    counts = ViewCounts(spark, str(tmp_path))
    counts.merge(make_view_events(spark, [(1, 0), (2, 0)]), "history")
    new_views = [(2, 299), (2, 300)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "counts")
        counts.merge_file(make_view_lines(spark, new_views))
    assert rows_of(counts.table.read(), "item_id", "cnt") == [(1, 1), (2, 1)]

    expected = [
        (1, at(300), 1, "kept"),
        (2, at(300), 2, "updated"),
        (2, at(600), 1, "inserted"),
    ]
    assert rows_of(counts.merge_file(make_view_lines(spark, new_views))) == expected
    assert (
        rows_of(
            ViewCounts(spark, str(tmp_path)).merge_file(
                make_view_lines(spark, new_views[::-1])
            )
        )
        == expected
    )


def test_refresh_across_midnight_recovers_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    old_views = [
        (item, MIDNIGHT_OFFSET_SECONDS - 400) for item in (1, 1, 2, 2, 3, 3, 4)
    ] + [(4, MIDNIGHT_OFFSET_SECONDS - 90_000), (4, MIDNIGHT_OFFSET_SECONDS + 86_000)]
    new_views = [(4, MIDNIGHT_OFFSET_SECONDS + 10), (4, MIDNIGHT_OFFSET_SECONDS + 10)]
    rankings = HotItemBoard(spark, str(tmp_path))
    rankings.refresh(make_view_events(spark, old_views), "history")
    before = rows_of(rankings.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "rankings")
        rankings.refresh_file(make_view_lines(spark, new_views))
    assert rows_of(rankings.read()) == before

    after = rows_of(hot_items(make_view_events(spark, old_views + new_views)))
    for _ in range(2):
        changes = rankings.refresh_file(make_view_lines(spark, new_views))
        assert rows_of(changes, "window_end", "rnk", "item_id", "cnt") == sorted(
            set(after) - set(before)
        )
        assert rows_of(rankings.read()) == after
