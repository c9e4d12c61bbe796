"""Exact token counts, with long documents split into overlapping chunks and tokenized in parallel.

A tokenizer first splits its input into pre-tokens, scanning left to right, and no token spans two pre-tokens.
A chunk that starts at an arbitrary offset may be split incorrectly at first. But once it shares a boundary with
the previous chunk, away from the edges of both, its later boundaries match those of the full text. Counts are
merged at the first shared boundary in each overlap. If an overlap has none, the document is retried with wider
overlaps. Retries always terminate, because the document eventually fits in a single chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from tidewatch.llm.columns import digest, text_or_empty
from tidewatch.llm.frames import join_as_struct, flatten_struct
from tidewatch.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    iter_batch_slices,
    distribute_package,
)
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, unique_column_name
from tidewatch.session import materialize, get_shuffle_partitions

_MAX_BATCH_BYTES = 2**16
_OVERLAP_GROWTH_FACTOR = 8

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_SCHEMA = pa.schema(
    {"key": pa.binary(), "start": pa.int64(), "text": pa.string()}
)
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "head": _BOUNDARIES_TYPE,
        "tail": _BOUNDARIES_TYPE,
    }
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 2**15, overlap: int = 256
) -> DataFrame:
    """Add `n_tokens`, the token count of each `text`, using the `tokenizers` file at `tokenizer_path`.

    No special tokens are added, and padding and truncation are disabled. Special tokens already in a text are
    counted as the library encodes them. Texts longer than `chunk_size` bytes are deduplicated and split every
    `chunk_size` characters into chunks that overlap by `overlap` characters.

    Null text counts as zero tokens, duplicate rows are preserved, and an existing `n_tokens` column is replaced.
    Only `text` is read. Empty input returns an empty DataFrame.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("the overlap must be positive and no larger than a chunk")
    distribute_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    @F.arrow_udf("long")
    def count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_load_encoder(definition.value).count(texts))

    count_col = unique_column_name("count", docs)
    is_long = F.octet_length(text_or_empty()) > chunk_size
    long_texts = docs.where(is_long).select(
        *alias_columns(key=digest(text_or_empty()), data=text_or_empty().cast("binary"))
    )
    counts = _count_tokens_in_chunks(long_texts, definition, chunk_size, overlap)
    long_docs = flatten_struct(
        join_as_struct(docs.where(is_long), digest(text_or_empty()), counts, count_col),
        count_col,
    )
    return (
        docs.where(~is_long)
        .withColumn("n_tokens", count_udf(text_or_empty().cast("binary")))
        .unionByName(long_docs)
    )


def _count_tokens_in_chunks(
    texts: DataFrame, definition: Broadcast, chunk_size: int, overlap: int
) -> DataFrame:
    """Return `n_tokens` for each distinct `key`, retrying misaligned texts with a wider overlap."""
    aligned_counts, pending_texts = [], texts
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _encode_chunks(
                    _split_into_chunks(pending_texts, chunk_size, overlap),
                    definition,
                    overlap,
                )
            )
        )
        aligned_counts.append(counts.where("aligned").drop("aligned"))
        misaligned_keys = counts.where(~F.col("aligned")).select("key")
        if misaligned_keys.isEmpty():
            return reduce(DataFrame.unionByName, aligned_counts)
        pending_texts = lookup(
            texts, materialize(misaligned_keys), ["key"], "left_semi"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_size = max(chunk_size, 2 * overlap)


def _split_into_chunks(texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, then repartition them evenly and deduplicate."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in dict(zip(batch["key"].to_pylist(), batch["data"])).items():
                text = data.as_py().decode(errors="replace")
                starts = range(0, max(len(text) - overlap, 1), chunk_size)
                chunk_texts = [
                    text[start : start + chunk_size + overlap] for start in starts
                ]
                yield pa.record_batch(
                    [[key] * len(starts), list(starts), chunk_texts],
                    schema=_CHUNK_SCHEMA,
                )

    chunks = texts.mapInArrow(split_batches, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "start"
    ).dropDuplicates(["key", "start"])


def _encode_chunks(chunks: DataFrame, definition: Broadcast, overlap: int) -> DataFrame:
    """Return each chunk's `n_tokens`, plus `head` and `tail` maps from overlap boundary to preceding token count."""

    def encode_chunk(key: bytes, start: int, text: str) -> dict:
        encoder = _load_encoder(definition.value)
        n_tokens, offsets, tokens_before = encoder.boundaries(text)

        def get_stable_boundaries(overlap_start: int) -> list[tuple[int, int]]:
            is_stable = (offsets >= overlap_start + encoder.reach) & (
                offsets <= overlap_start + overlap - encoder.reach
            )
            return list(
                zip(
                    (start + offsets[is_stable]).tolist(),
                    tokens_before[is_stable].tolist(),
                )
            )

        overlaps = {
            "head": get_stable_boundaries(0),
            "tail": get_stable_boundaries(len(text) - overlap),
        }
        return {"key": key, "start": start, "n_tokens": n_tokens, **overlaps}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                encode_chunk(**batch.slice(index, 1).to_pylist()[0])
                for index in range(len(batch))
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)

    return chunks.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Merge chunk counts into `n_tokens` per `key`. The total is valid only if all overlaps are `aligned`."""
    paired = chunks.withColumn(
        "next", F.lead("head").over(Window.partitionBy("key").orderBy("start"))
    )
    paired = paired.withColumn(
        "seam", F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    )
    is_last = F.isnull("next")
    boundary = F.col("seam")
    net_tokens = F.when(is_last, F.col("n_tokens")).otherwise(
        F.col("tail")[boundary] - F.col("next")[boundary]
    )
    return paired.groupBy("key").agg(
        *alias_columns(
            n_tokens=F.sum(net_tokens), aligned=F.every(is_last | boundary.isNotNull())
        )
    )


class _Encoder:
    """Tokenizer wrapper that encodes without padding, truncating or adding special tokens."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        # Boundaries this close to a chunk edge are unreliable because of truncated special tokens and lookahead.
        self.reach = max((len(token.content) for token in added_tokens), default=0) + 4
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_before_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the token count, the pre-token start offsets, and the number of tokens before each offset."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        tokens_before = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, float), prepend=-1)
        )
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        offsets, first_indices = np.unique(
            token_starts[tokens_before], return_index=True
        )
        return len(encoding), offsets, tokens_before[first_indices]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        A byte-level pre-token never contains a space after a visible character. Those positions are boundaries
        regardless of context, so texts are split there and each distinct word is encoded only once.
        """
        if not self._splits_before_spaces:
            return self._count_each(texts)
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (
            data[:-1].view(np.int8) > ord(" ")
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        cumulative_counts = np.zeros(len(word_offsets), np.int64)
        np.cumsum(
            self._count_each(words.dictionary)[words.indices.to_numpy()],
            out=cumulative_counts[1:],
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, offsets)])

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in iter_batch_slices(
            flatten_binary_array(texts)[1], _MAX_BATCH_BYTES
        ):
            decoded = [
                text.decode(errors="replace") for text in texts[batch_slice].to_pylist()
            ]
            counts[batch_slice] = list(
                map(
                    len,
                    self._tokenizer.encode_batch_fast(
                        decoded, add_special_tokens=False
                    ),
                )
            )
        return counts


@lru_cache(maxsize=2)
def _load_encoder(definition: bytes) -> _Encoder:
    # Each task has one core, but by default `tokenizers` starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
