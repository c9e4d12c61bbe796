"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Documents are deduplicated by fingerprint before the similarity join, so exact duplicates add no join cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.columns import document_key, text_or_empty
from tidewatch.llm.hamming_join import find_spanning_edges
from tidewatch.llm.workers import distribute_package
from tidewatch.operators.graphs import connected_components
from tidewatch.operators.joins import lookup, with_group_totals
from tidewatch.operators.rows import alias_columns, unique_column_name
from tidewatch.session import materialize

_HASH_SEED = 42
_MAX_BATCH_SHINGLES = 2**16 - 1


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, signed 64-bit `fingerprint` and `component_id` of every row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. The component id is the
    smallest `doc_id` in the connected component, and is null only if all of its ids are null. Null and blank
    texts have fingerprint zero, which is matched like any other. Texts are never truncated, duplicate rows are
    preserved, extra columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    labelled_df = lookup(
        fingerprints,
        _find_canonical_documents(fingerprints, max_distance),
        ["fingerprint"],
    )
    return labelled_df.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component of `find_near_duplicate_components`, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties between equal ids are broken by a hash of
    the row contents.
    """
    key_col = unique_column_name("key", docs)
    rank_col = unique_column_name("rank", docs)
    canonical_docs = _find_canonical_documents(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = canonical_docs.filter(
        F.col("fingerprint") == F.col("first.fingerprint")
    ).select(F.col("first.key").alias(key_col))
    tiebreaker = F.xxhash64(
        F.to_json(F.struct("*").withField("text", F.isnull("text")))
    )
    keyed_df = docs.select(
        "*", document_key().alias(key_col), tiebreaker.alias(rank_col)
    )
    # Spark also applies this window group limit before the shuffle, so duplicate rows do not cause skew.
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, rank_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash as little-endian bytes, setting each bit that is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_BATCH_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _MAX_BATCH_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    distribute_package(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(fingerprint(text.as_py(), shingle_words) for text in texts),
                "<i8",
            )
        )

    columns = alias_columns(
        key=document_key(), fingerprint=simhash(text_or_empty().cast("binary"))
    )
    return materialize(docs.select("doc_id", *columns))


def _find_canonical_documents(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to the canonical document (`first`) of its connected component."""
    document = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "key", "fingerprint"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(document).alias("own"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    component_members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_docs = with_group_totals(
        component_members, ["component"], first=F.min("own")
    ).select("fingerprint", "first")
    return distinct_fingerprints.join(canonical_docs, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "own").alias("first")
    )
