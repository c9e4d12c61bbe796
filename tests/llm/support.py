"""Helpers for building small test corpora. All generated texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that the operators use internally, plus names that need quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "_hash",
        "_verdict",
        "_own",
        "_draw",
        "_copy",
        "_rank",
        "_place",
        "_repeats",
        "_pieces",
    ),
    *(
        "_count",
        "count",
        "line",
        "start",
        "bucket",
        "group",
        "rows",
        "first",
        "doc",
        "a.b",
        "two words",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "an",
        "be",
        "ché",
        "do",
        "er",
        "fü",
        "gi",
        "ho",
        "ist",
        "ka",
        "lo",
        "mu",
        "ñe",
        "or",
        "pa",
        "ti",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (2, generate_text(1, 60), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n\x0b\x0c\r ", "a"),
        (None, generate_text(2, 50), None),
        (None, None, None),
        (6, generate_text(3, 40), "b"),
        (6, generate_text(4, 40), "b"),
        (7, generate_text(5, 40_000), "a"),
        (8, "x" * 40_000, "a"),
        (
            -9,
            "İstanbul ẞ 漢字かな 🙂 ▁\x00\u0085 <|endoftext|> #*$%&|<> A\r\nb\n\nb\n",
            "ü",
        ),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMA)


def make_document_rows(texts: Iterable[str | None], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def read_parquet_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple = ("doc_id", "text", "source"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def add_sentinel_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Append sentinel columns, each containing its own name, to detect column name collisions."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def assert_sentinel_columns_preserved(rows: list, *extra_names: str) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
