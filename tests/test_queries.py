"""Compare each catalog query with its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    SPLIT_EVERY_ROW_CONF,
    assert_matches_sql,
    get_expected_sql,
    rows_of,
    settings,
)
from tidewatch.queries import operators
from tidewatch.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_expected_sql(name)]

# Queries on tables this small spend most of their time waiting, so run several concurrently.
MAX_CONCURRENT_QUERIES = 6


def submit_query_checks(request, check) -> Iterator[dict[str, Future]]:
    """Submit `check` for each query selected in the test class and yield futures for the tests to wait on."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    return assert_matches_sql(
        QUERIES[name](spark, data_dir), get_expected_sql(name), data_dir
    )


class TestShopTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def row_counts(request, spark, data_dir):
        yield from submit_query_checks(
            request, lambda name: assert_query_matches_sql(spark, name, data_dir)
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestEdgeCaseTablesWithSplitKeysInNonUtcTimeZone:
    @pytest.fixture(scope="class")
    @staticmethod
    def row_counts(request, spark, awkward_dir):
        with settings(
            spark,
            {**SPLIT_EVERY_ROW_CONF, "spark.sql.session.timeZone": "America/St_Johns"},
        ):
            yield from submit_query_checks(
                request, lambda name: assert_query_matches_sql(spark, name, awkward_dir)
            )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, empty_dir):
        def check(name: str) -> None:
            if name in QUERIES_WITH_SQL:
                assert_query_matches_sql(spark, name, empty_dir)
            elif name == "stream_lag_report":
                report = QUERIES[name](spark, empty_dir).collect()
                assert {(row.input_rows, row.pending_rows) for row in report} == {
                    (0, 0)
                }
            else:
                assert QUERIES[name](spark, empty_dir).collect() == []

        yield from submit_query_checks(request, check)

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_empty_input(self, checks, name):
        checks[name].result()


def test_side_outputs_route_payments_by_reason(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(operators, "scratch_folder", lambda *_: str(tmp_path))
    operators.side_output(spark, data_dir)
    for reason in ("orphan", "repeat", "late"):
        assert set(rows_of(spark.read.parquet(str(tmp_path / reason)), "reason")) == {
            (reason,)
        }


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
