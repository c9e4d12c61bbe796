"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import to_arrow_table
from tidewatch.operators.timeline import MIN_CUTS_SETTING, ROWS_PER_CUT_SETTING
from tidewatch.queries.catalog import QUERIES
from tidewatch.sources.tables import (
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
)

SPLIT_EVERY_ROW_CONF = {ROWS_PER_CUT_SETTING: "1", MIN_CUTS_SETTING: "1"}

# 2017-11-26 01:00:00 UTC, aligned to a boundary of every window used in the tests.
T0 = 1_511_658_000


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `T0`."""
    return datetime(1970, 1, 1) + timedelta(seconds=T0 + seconds)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(list(rows), schema), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(lines), "line_no BIGINT, line STRING")


def behavior(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build behavior events from `(user_id, item_id, category_id, behavior, seconds after T0)` tuples."""
    return BEHAVIOR_EVENTS.timed(
        make_df(
            spark, ((*row[:-1], T0 + row[-1]) for row in rows), BEHAVIOR_EVENTS.schema
        )
    )


def logins(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build login events from `(user_id, ip, event_type, seconds after T0)` tuples in arrival order."""
    return LOGIN_EVENTS.timed(
        make_df(spark, make_event_rows(rows), LOGIN_EVENTS.schema)
    )


def order_events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build order events from `(order_id, event_type, seconds after T0)` tuples in arrival order."""
    return ORDER_EVENTS.timed(
        make_df(spark, make_event_rows(rows), ORDER_EVENTS.schema)
    )


def requests(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build web requests from `(ip, url, seconds after T0)` tuples in arrival order."""
    return WEB_REQUESTS.timed(
        make_df(spark, make_request_rows(rows), WEB_REQUESTS.schema)
    )


def make_event_rows(rows: Iterable[tuple], first_seq: int = 0) -> list[tuple]:
    return [(seq, *row[:-1], T0 + row[-1]) for seq, row in enumerate(rows, first_seq)]


def make_request_rows(rows: Iterable[tuple]) -> list[tuple]:
    return [
        (seq, ip, "-", "GET", url, T0 * 1000 + int(f"{seconds * 1000:.0f}"))
        for seq, (ip, url, seconds) in enumerate(rows)
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples, sorted with nulls first."""
    return _sort_rows(df.select(*columns or "*").collect())


def get_expected_sql(query_name: str) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same columns and rows as the SQL result, and return the row count."""
    connection = connect_duckdb(data_dir)
    relation = connection.sql(sql)
    assert df.columns == list(relation.columns)
    actual = rows_of(df)
    expected = _sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected
