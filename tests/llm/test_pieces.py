from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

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
from tidewatch.llm.piece_lattice import PieceModel
from tidewatch.llm.pieces import decode_pieces, sample_pieces
from tidewatch.llm.vocabularies import SENTENCEPIECE_FILE, resolve_vocabulary_path


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_vocabulary_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(library) -> PieceModel:
    return PieceModel(library.serialized_model_proto())


def enumerate_segmentations(
    library: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        prefix_ids = (library.piece_to_id(text[:length]),)
        if prefix_ids == (library.unk_id(),) and length == 1:
            prefix_ids = tuple(
                library.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        if prefix_ids != (library.unk_id(),):
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in enumerate_segmentations(library, text[length:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("there", 0.0), ("there", 0.2), ("éte  a\n𓀀", 0.1), ("renting", 50.0)],
)
def test_sampled_segmentations_match_expected_distribution(library, model, text, alpha):
    segmentations = list(enumerate_segmentations(library, f" {text}".replace(" ", "▁")))
    scores = [alpha * model.log_probabilities[list(ids)].sum() for ids in segmentations]
    weights = [math.exp(score - max(scores)) for score in scores]
    n_samples = 40_000
    counts = Counter(
        map(
            tuple,
            model.sample(
                pa.array([text] * n_samples), np.arange(n_samples), alpha
            ).to_pylist(),
        )
    )
    assert counts.keys() <= set(segmentations)
    for ids, weight in zip(segmentations, weights):
        expected = n_samples * weight / sum(weights)
        assert abs(counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.binary() | (st.text() | st.text(" ▁ae\n<s>")).map(str.encode)
    )
)
def test_encoding_round_trips_arbitrary_bytes_and_is_independent_of_batching(
    model, texts
):
    array = pa.array(texts, pa.binary())
    seeds = np.arange(len(texts))
    batched = model.sample(array, seeds, 0.1)
    assert model.decode(batched).to_pylist() == texts
    unbatched = [
        model.sample(array[n : n + 1], seeds[n : n + 1], 0.1)[0].as_py()
        for n in range(len(texts))
    ]
    assert batched.to_pylist() == unbatched


def test_sentencepiece_library_decodes_query_output(spark, library, data_dir):
    actual = queries.sampled_pieces(spark, data_dir).collect()
    assert sorted(
        (row.doc_id, library.decode(row.piece_ids)) for row in actual
    ) == sorted(row[:2] for row in read_parquet_rows(data_dir))
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in actual)


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(spark, path):
    docs = documents(spark, make_document_rows([generate_text(1, 200)] * 6))
    actual = rows_of(sample_pieces(docs, path), "doc_id", "piece_ids")
    assert len({tuple(ids) for _, ids in actual}) == 6
    assert (
        rows_of(sample_pieces(docs.coalesce(1), path), "doc_id", "piece_ids") == actual
    )
    assert rows_of(sample_pieces(docs, path, seed=1), "doc_id", "piece_ids") != actual


def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, path):
    encoded = sample_pieces(
        add_sentinel_columns(
            documents(spark, make_edge_case_rows()), "Piece_Ids", "lossless"
        ),
        path,
    )
    actual = decode_pieces(encoded.drop("text"), path).collect()
    assert [
        (row.doc_id, row.text, row.source) for row in actual
    ] == make_edge_case_rows()
    assert (
        all(row.lossless for row in actual)
        and actual[0].piece_ids == actual[1].piece_ids
    )
    assert [(row.piece_ids, row.n_pieces) for row in actual[3:5]] == [
        (None, 0),
        ([], 0),
    ]
    assert_sentinel_columns_preserved(actual)


def test_empty_input(spark, path):
    assert (
        decode_pieces(sample_pieces(documents(spark, []), path), path).collect() == []
    )
