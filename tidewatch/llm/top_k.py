"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

Vector dimensions are split into slices. Each query has one list of partial scores per slice, and a candidate's
full score is the sum of its partial scores.

1. Compute and merge full scores for the top entries of each local list. The k-th best is a safe cutoff.
2. Broadcast the cutoffs. A candidate can reach a cutoff only if some partial score is at least cutoff / n_slices,
   so select those candidates and prune any whose upper bound is still below the cutoff.
3. Compute full scores for the remaining candidates and merge the top k from every task.

Queries are broadcast in fixed-size blocks, so candidate vectors are never shuffled. Each task holds all slices
of its rows and emits at most k entries per query, regardless of ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.workers import distribute_package
from tidewatch.operators.rows import alias_columns
from tidewatch.session import materialize, scratch_folder

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
_SCORE_LIMIT = 2**62
_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096

# Selects entries from one tile's partial scores and returns (query indices, candidate indices).
_CandidateSelector = Callable[[np.ndarray, slice], tuple[np.ndarray, np.ndarray]]


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x). Return null for a null vector or any non-finite component."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda value: F.floor(scale * value)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_slices: int = 2,
    block_components: int = 2**22,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer array `vector`; other columns are ignored. Ties go to
    the smaller id, and self-matches are excluded. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded. Neither input is deduplicated, and the result is empty if either input is.
    The job fails if the vectors are large enough for a score to exceed 2**62.

    Each query block holds at most `block_components` vector components, or a single query that exceeds the limit.
    """
    if k < 1 or n_slices < 1:
        raise ValueError("k and n_slices must be at least 1")
    spark = queries.sparkSession
    distribute_package(spark)
    candidates = _filter_valid_vectors(candidates)
    results_path = scratch_folder(spark, "top-k")
    for block in _iter_query_blocks(_filter_valid_vectors(queries), block_components):
        broadcast_block = spark.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), _to_matrix(block["vector"].combine_chunks()))
        )
        search = partial(_find_block_top_k, candidates, broadcast_block, k, n_slices)

        kth_best = (
            search(partial(_select_top_n_per_list, k + 1))
            .filter(F.col("rank") == k)
            .select("query", "score")
            .toArrow()
        )
        cutoffs = np.full(len(block), -_SCORE_LIMIT)
        cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
        broadcast_cutoffs = spark.sparkContext.broadcast(cutoffs)

        top_k = search(partial(_select_by_threshold, broadcast_cutoffs))
        top_k.select("query_id", "rank", "vec_id", "score").write.mode(
            "append"
        ).parquet(results_path)
        broadcast_block.destroy()
        broadcast_cutoffs.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        *alias_columns(
            vec_id=F.col("vec_id").cast("long"),
            vector=F.col("vector").cast("array<long>"),
        )
    )
    return df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _iter_query_blocks(queries: DataFrame, block_components: int) -> Iterator[pa.Table]:
    """Yield queries in size-limited blocks, using per-partition row counts to find the block boundaries."""
    indexed = materialize(
        queries.withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed.groupBy("part")
        .agg(F.min("row"), F.count("*"), F.max(F.size("vector")))
        .orderBy("part")
        .collect()
    )
    block_size = max(
        block_components
        // max([1, *(dimensions for *_, dimensions in partition_stats)]),
        1,
    )
    starts, rows_seen = [], 0
    for _, first_row, n_rows, _ in partition_stats:
        starts.extend(
            range(first_row + -rows_seen % block_size, first_row + n_rows, block_size)
        )
        rows_seen += n_rows
    for start, stop in zip(starts, [*starts[1:], 2**63 - 1]):
        yield indexed.filter((F.col("row") >= start) & (F.col("row") < stop)).select(
            "vec_id", "vector"
        ).toArrow()


def _select_top_n_per_list(
    n: int, lists: np.ndarray, queries: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Select entries that rank in the top `n` of any partial score list."""
    n = min(n, lists.shape[2])
    is_selected = np.zeros(lists.shape[1:], bool)
    for scores in lists:
        np.put_along_axis(
            is_selected, np.argpartition(scores, -n)[:, -n:], True, axis=1
        )
    return np.nonzero(is_selected)


def _select_by_threshold(
    cutoffs: Broadcast, lists: np.ndarray, queries: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Select entries that meet the uniform threshold in any list and whose upper bound meets the cutoff."""
    cutoff = cutoffs.value[queries]
    threshold = -(-cutoff // len(lists))
    query_idx, candidate_idx = np.nonzero((lists >= threshold[:, None]).any(axis=0))
    upper_bound = np.maximum(
        lists[:, query_idx, candidate_idx], threshold[query_idx] - 1
    ).sum(axis=0)
    can_reach_cutoff = upper_bound >= cutoff[query_idx]
    return query_idx[can_reach_cutoff], candidate_idx[can_reach_cutoff]


def _find_block_top_k(
    candidates: DataFrame,
    block: Broadcast,
    k: int,
    n_slices: int,
    choose: _CandidateSelector,
) -> DataFrame:
    """Rank the entries selected by `choose` by full score and return the top `k` per `query` in the block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = block.value
        top_k_by_tile = {
            offset: np.zeros((3, 0), np.int64)
            for offset in range(0, len(query_ids), _TILE_QUERIES)
        }
        for batch in batches:
            for start in range(0, len(batch), _TILE_CANDIDATES):
                tile = batch.slice(start, _TILE_CANDIDATES)
                ids = tile["vec_id"].to_numpy()
                vectors = _to_matrix(tile["vector"])
                for offset, top_k in top_k_by_tile.items():
                    query_slice = slice(offset, offset + _TILE_QUERIES)
                    partial_scores = _compute_partial_scores(
                        query_vectors[query_slice], vectors, n_slices
                    )
                    query_idx, candidate_idx = choose(partial_scores, query_slice)
                    entries = np.stack(
                        [
                            query_idx + offset,
                            ids[candidate_idx],
                            partial_scores[:, query_idx, candidate_idx].sum(axis=0),
                        ]
                    )
                    top_k_by_tile[offset] = _select_top_k_per_query(
                        np.hstack(
                            [top_k, entries[:, query_ids[entries[0]] != entries[1]]]
                        ),
                        k,
                    )
        query_idx, vec_id, score = np.hstack(list(top_k_by_tile.values()))
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": query_ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )

    entries = candidates.mapInArrow(
        search_partition, "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return entries.withColumn("rank", rank).filter(F.col("rank") <= k)


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, n_slices: int
) -> np.ndarray:
    """Compute exact inner products indexed by (slice, query, candidate), using doubles only when lossless."""
    n_dims = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :n_dims].astype(float)
    right = candidates[:, :n_dims].astype(float)
    score_bound = np.sqrt(
        np.einsum("ij,ij->i", left, left).max()
        * np.einsum("ij,ij->i", right, right).max()
    )
    if score_bound >= _SCORE_LIMIT:
        raise ValueError(
            "the vectors are too large for their inner products to be held in 64 bits"
        )
    if score_bound >= 2**52:
        left = queries[:, :n_dims]
        right = candidates[:, :n_dims]
    partial_scores = np.empty((n_slices, len(left), len(right)), np.int64)
    for slice_idx in range(n_slices):
        dimensions = slice(
            slice_idx * n_dims // n_slices, (slice_idx + 1) * n_dims // n_slices
        )
        partial_scores[slice_idx] = left[:, dimensions] @ right[:, dimensions].T
    return partial_scores


def _select_top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    """Keep the top `k` entries per query. Each column of `entries` is a (query, id, score) triple."""
    entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    return entries[
        :, np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0]) < k
    ]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
