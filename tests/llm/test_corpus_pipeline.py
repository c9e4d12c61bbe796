from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tidewatch.llm.pieces import decode_pieces
from tidewatch.llm.vocabularies import SENTENCEPIECE_FILE, resolve_vocabulary_path
from tidewatch.session import materialize

STAGES = dict(corpus_pipeline.STAGES)
SHARED_PASSAGE = generate_text(100, 60)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 2_000 if doc_id == 1 else 150) for doc_id in range(40)
}
INJECTED_TEXTS = {
    50: "too short",
    51: "again and " * 50,
    52: CLEAN_TEXTS[0],
    53: CLEAN_TEXTS[1] + " edited",
    54: f"{generate_text(54, 200)} <{SHARED_PASSAGE}>",
    55: f"{generate_text(55, 200)} [{SHARED_PASSAGE}]",
    **{
        doc_id: f"{generate_text(doc_id, 100)}\nRead more on page {doc_id}"
        for doc_id in range(60, 70)
    },
}


def make_test_corpus(spark):
    rows = [
        (doc_id, text, "small" if 30 <= doc_id < 40 else "large")
        for doc_id, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
    ]
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs, stage_outputs = make_test_corpus(spark), []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        actual = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", "n_chars"]
        assert all(row.n_chars == len(row.text) for row in actual)
        stage_outputs.append([(row.doc_id, row.text) for row in actual])
    filtered, near_deduped, substring_deduped, mixed = stage_outputs

    expected = CLEAN_TEXTS | {
        doc_id: text.split("\n")[0]
        for doc_id, text in INJECTED_TEXTS.items()
        if doc_id > 51
    }
    assert sorted(filtered) == sorted(expected.items())
    del expected[52], expected[53]
    assert sorted(near_deduped) == sorted(expected.items())
    assert sorted(substring_deduped) == sorted(
        (expected | {55: f"{generate_text(55, 200)} []"}).items()
    )
    assert set(mixed) < set(substring_deduped) and max(Counter(mixed).values()) > 1

    decoded = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)),
        resolve_vocabulary_path(SENTENCEPIECE_FILE),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(mixed)


def test_run_preserves_input_and_retains_one_intermediate_copy(
    spark, tmp_path, monkeypatch
):
    make_test_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr("tidewatch.session._shared_root", lambda _: str(shared_dir))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    columns_by_table = {
        file.parent: set(pq.read_schema(file).names)
        for file in shared_dir.glob("*/*.parquet")
    }
    assert (
        sum(
            bool(columns & {"text", "context", "line"})
            for columns in columns_by_table.values()
        )
        == 1
    )
    assert encoded.count() > 0
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(
        CLEAN_TEXTS | INJECTED_TEXTS
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(spark, name):
    docs = add_sentinel_columns(
        documents(spark, make_edge_case_rows()), "kept", "fingerprint", "spans", "copy"
    )
    actual = STAGES[name](
        spark, docs.withColumn("n_chars", F.lit(None).cast("long")), ""
    ).collect()
    assert {row.doc_id for row in actual} <= {
        doc_id for doc_id, *_ in make_edge_case_rows()
    }
    assert_sentinel_columns_preserved(actual, "kept", "fingerprint", "spans", "copy")


def test_empty_input(spark, tmp_path):
    make_test_corpus(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
