from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import rows_of
from tidewatch.llm import queries
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.vocabularies import BYTE_BPE_FILE, resolve_vocabulary_path


def compute_reference_token_counts(
    rows: list[tuple], vocabulary_file: str = BYTE_BPE_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_file))
    return [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text, _ in rows
    ]


def make_edge_case_texts() -> list[str]:
    """Generate texts with many context-dependent token boundaries."""
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        " ",
        " ",
        "'",
        "'ll",
        "'s",
        "l",
        "the",
        "é",
        "é",
        "漢",
        "🙂",
    ]
    fragments += [
        "12",
        "!",
        "<|endoftext|>",
        "<|",
        "|>",
        "\x7f",
        "\x1c",
        "ab" * 60,
        " " * 70,
        "'s" * 40,
    ]
    return [
        "".join(
            rng.choices(
                fragments[: rng.randint(3, len(fragments))], k=rng.randrange(400)
            )
        )
        for _ in range(200)
    ]


def test_token_lengths_query_matches_reference_tokenizer(spark, small_data_dir):
    rows = sorted(read_parquet_rows(small_data_dir))
    expected = [
        (row[0], len(row[1].encode()), n, n > 512)
        for row, (_, n) in zip(rows, compute_reference_token_counts(rows))
    ]
    assert rows_of(queries.token_lengths(spark, small_data_dir)) == expected


@pytest.mark.parametrize(
    ("name", "chunk_size"),
    [(BYTE_BPE_FILE, 2**15), (BYTE_BPE_FILE, 64), ("word_bpe_49k.json", 100)],
)
def test_edge_case_token_counts_are_independent_of_chunk_size(spark, name, chunk_size):
    rows = make_document_rows([*make_edge_case_texts(), generate_text(1, 2_000)])
    counts_df = count_tokens(
        documents(spark, rows), resolve_vocabulary_path(name), chunk_size, overlap=60
    )
    assert rows_of(counts_df, "doc_id", "n_tokens") == compute_reference_token_counts(
        rows, name
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = make_edge_case_rows() + [(None, generate_text(6, 9_000), None)] * 2
    actual = count_tokens(
        add_sentinel_columns(documents(spark, rows), "N_Tokens"),
        resolve_vocabulary_path(BYTE_BPE_FILE),
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        compute_reference_token_counts(rows)
    )
    assert_sentinel_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_vocabulary_path(BYTE_BPE_FILE)
        ).collect()
        == []
    )
