"""Reproducible sampled SentencePiece encoding and lossless decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.frames import compute_once, flatten_struct
from tidewatch.llm.piece_lattice import PieceModel
from tidewatch.llm.workers import (
    flatten_binary_array,
    iter_batch_slices,
    distribute_package,
)
from tidewatch.operators.rows import unique_column_name

_MAX_BATCH_BYTES = 2**21


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample a segmentation of each `text`, adding `piece_ids`, `n_pieces` and a `lossless` round-trip flag.

    Segmentations are weighted by their probability to the power `alpha`: zero samples uniformly, and a large
    value selects the most likely one. Sampling depends only on `seed`, the `key` columns and the text, so
    duplicate rows and reruns give the same result; use a different seed for each epoch. Null keys are allowed.

    Null text produces null ids and zero pieces, and empty text produces an empty list. Texts are encoded without
    truncation or BOS/EOS ids. Existing columns with the output names are replaced, and empty input returns an
    empty DataFrame. The model is read from `model_path` on the driver and serialized with the tasks.
    """
    if alpha < 0:
        raise ValueError(f"alpha must not be negative, got {alpha}")
    distribute_package(docs.sparkSession)
    serialized = Path(model_path).read_bytes()

    @F.arrow_udf("piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = _load_model(serialized)
        for texts, seeds in batches:
            for batch_slice in iter_batch_slices(
                flatten_binary_array(texts)[1], _MAX_BATCH_BYTES
            ):
                ids = model.sample(
                    texts[batch_slice], seeds[batch_slice].to_numpy(), alpha
                )
                lossless = pc.equal(model.decode(ids), texts[batch_slice]).fill_null(
                    True
                )
                n_pieces = ids.value_lengths().fill_null(0).cast(pa.int64())
                yield pa.StructArray.from_arrays(
                    [ids, n_pieces, lossless], ["piece_ids", "n_pieces", "lossless"]
                )

    struct_col = unique_column_name("pieces", docs)
    encoded = encode(
        F.col("text").cast("string").cast("binary"), F.xxhash64(F.lit(seed), *key)
    )
    return flatten_struct(compute_once(docs, struct_col, encoded), struct_col)


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into `text`, skipping control ids and null ids. A null list decodes to null.

    An out-of-vocabulary id fails the job, since it means that the ids come from a different model.
    """
    distribute_package(rows.sparkSession)
    serialized = Path(model_path).read_bytes()

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _load_model(serialized).decode(ids)

    return rows.withColumn("text", decode("piece_ids").cast("string"))


@lru_cache(maxsize=2)
def _load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)
