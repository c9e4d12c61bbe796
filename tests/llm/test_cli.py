"""Tests for the corpus CLI commands, which read and write Parquet tables. All texts and pages are synthetic."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import documents, make_document_rows, generate_text
from tests.support import make_df, rows_of
from tidewatch.llm.cli import main
from tidewatch.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_vocabulary_path,
)


@pytest.fixture
def run(spark, tmp_path):
    paths = (str(tmp_path / str(index)) for index in count())

    def run_command(command: str, df, *options: str):
        input_path, output_path = next(paths), next(paths)
        df.write.parquet(input_path)
        main([command, input_path, output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_extracts_filters_and_deduplicates_pages(spark, run):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    texts = [first, first, generate_text(3, 25), f"{second}|{first}"]
    rows = make_document_rows(
        f'<nav><a href="/">Home</a></nav><p>{text}</p>' for text in texts
    )
    extracted = run(
        "extract",
        make_df(spark, rows, "doc_id BIGINT, markup STRING, site STRING"),
        "--html",
        "markup",
    )
    filtered = run("filter", extracted, "--host", "site", "--min-words", "30")
    deduplicated = run(
        "cut-repeats",
        run("dedup", filtered, "--max-distance", "0"),
        "--min-bytes",
        "120",
    )
    assert deduplicated.columns == ["doc_id", "site", "text"]
    assert rows_of(deduplicated, "doc_id", "text") == [(0, first), (3, f"{second}|")]


def test_counts_tokens_and_round_trips_text(spark, run):
    docs = documents(spark, make_document_rows(["Hello world", None]))
    model_path = resolve_vocabulary_path(SENTENCEPIECE_FILE)
    assert rows_of(
        run("count-tokens", docs, resolve_vocabulary_path(BYTE_BPE_FILE)),
        "doc_id",
        "n_tokens",
    ) == [(0, 2), (1, 0)]
    encoded = run("encode", docs, model_path, "--alpha", "0", "--seed", "3")
    assert "text" not in encoded.columns
    assert rows_of(run("decode", encoded, model_path), "doc_id", "text") == [
        (0, "Hello world"),
        (1, None),
    ]


def test_mixes_sources_and_writes_shards(spark, run):
    docs = documents(spark, [(n, generate_text(n, 10), "ab"[n % 2]) for n in range(40)])
    mixed = run("mix", docs, "--weights", "a=1,b=0", "--epochs", "2")
    shards = run("shard", mixed, "--shards", "2")
    assert rows_of(shards, "doc_id") == rows_of(mixed, "doc_id")
    assert set(rows_of(shards, "source", "shard")) == {("a", 0), ("a", 1)}


def test_scan_licenses_labels_documents(spark, run):
    docs = documents(
        spark,
        make_document_rows(["Released under the MIT License.", "Nothing to declare."]),
    )
    assert rows_of(
        run("scan-licenses", docs, "--threshold", "0.9"), "doc_id", "labels"
    ) == [(0, ["mit"]), (1, [])]


def test_search_returns_nearest_neighbors(spark, run, tmp_path):
    vectors = make_df(
        spark,
        [(1, [1, 0]), (2, [3, 1]), (3, [2, 9])],
        "vec_id BIGINT, vector ARRAY<BIGINT>",
    )
    vectors.filter("vec_id = 1").write.parquet(str(tmp_path / "queries"))
    assert rows_of(run("search", vectors, str(tmp_path / "queries"), "--top", "1")) == [
        (1, 1, 2, 3)
    ]


def test_does_not_overwrite_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "pages")
    make_df(spark, [("<p>Kept</p>",)], "html STRING").write.parquet(table_path)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["extract", table_path, table_path])
