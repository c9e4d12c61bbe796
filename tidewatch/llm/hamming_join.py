"""Exact Hamming distance self-join of 64-bit fingerprints, using segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on their Hamming distance.

The range join partitions that space with several grids. The coordinates are divided into blocks, and each grid
ignores `max_distance` of them. Two points within the distance cannot differ in more blocks than that, so they
share a cell in at least one grid. Candidate pairs in a cell are filtered by the Manhattan bound, then verified
against the fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.workers import distribute_package, rebatch_by_key
from tidewatch.operators.joins import lookup
from tidewatch.session import materialize, get_shuffle_partitions

# Approximate cost of shuffling one row, measured in comparisons.
_ROW_COST = 100


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    stripe_size: int = 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of distinct fingerprints within `max_distance`.

    Each cell emits a spanning forest of its matches, so the output scales with the number of fingerprints, not
    pairs. A cell with more than `stripe_size` points is split into stripes, and each pair of stripes forms a
    separate tile. Narrow segments are the most selective: with wide ones, most popcounts are close to the mean.
    """
    if (
        segment_bits not in (2, 4, 8, 16, 32)
        or not 0 <= max_distance < 64 // segment_bits
    ):
        raise ValueError(
            "segments must divide the 64 bits evenly, and into more parts than max_distance"
        )
    spark = fingerprints_df.sparkSession
    distribute_package(spark)
    points_df = materialize(
        fingerprints_df.select(
            "fingerprint",
            _encode_segment_bit_counts(F.col("fingerprint"), segment_bits).alias(
                "point"
            ),
        )
    )
    masks = np.array(
        choose_grid_masks(points_df.count(), max_distance, segment_bits), np.uint64
    ).view(np.int64)
    cell_id = F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask")))
    cells_df = points_df.withColumn("mask", F.explode(F.lit(masks))).select(
        "fingerprint", "point", cell_id.alias("cell")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids, points, fingerprints = (
                batch[name].to_numpy() for name in ("tile", "point", "fingerprint")
            )
            roots = fingerprints[
                _find_component_roots(
                    tile_ids,
                    points.view(np.uint64),
                    fingerprints.view(np.uint64),
                    max_distance,
                )
            ]
            yield pa.record_batch({"a": roots, "b": fingerprints}).filter(
                roots != fingerprints
            )

    tiles_df = _replicate_to_tiles(cells_df, stripe_size).repartition(
        get_shuffle_partitions(spark), "tile"
    )
    return (
        tiles_df.sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(emit_edges, "a BIGINT, b BIGINT")
        .distinct()
    )


def choose_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, selecting the bits of a point that determine its cell.

    More blocks mean more grids with sparser cells. Any block count finds every match, so it is chosen by estimated
    cost. A cell spans at least two blocks, since real fingerprints cluster more than random ones.
    """
    n_segments = 64 // segment_bits
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_blocks: int) -> float:
        cell_size = n_points * collision_probability ** (
            n_segments * (1 - max_distance / n_blocks)
        )
        return math.comb(n_blocks, max_distance) * (_ROW_COST + cell_size / 2)

    n_blocks = min(
        range(max_distance + 2, n_segments + 1), key=estimate_cost, default=n_segments
    )
    segment_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    block_masks = [sum(segment_masks[start::n_blocks]) for start in range(n_blocks)]
    return [
        sum(selected_masks)
        for selected_masks in combinations(block_masks, n_blocks - max_distance)
    ]


def _encode_segment_bit_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Pack the segment popcounts into one integer, each unary-encoded at the position of its segment.

    The Manhattan distance between two points is then the popcount of their XOR.
    """

    def encode_segment(shift: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(
        lambda acc, shift: acc.bitwiseOR(encode_segment(shift)),
        range(0, 64, segment_bits),
        F.lit(0),
    )


def _replicate_to_tiles(cells_df: DataFrame, stripe_size: int) -> DataFrame:
    """Replicate each point to every `tile` (pair of stripes) in its cell that includes the point's stripe."""
    stripe_counts_df = cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / stripe_size).alias("stripes")
    )
    cells_df = lookup(
        cells_df,
        materialize(stripe_counts_df.filter(F.col("stripes") > 1)),
        ["cell"],
        "left",
    ).fillna({"stripes": 1})
    stripe_id = F.pmod(F.xxhash64("fingerprint"), "stripes")
    replicated_df = cells_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1))
    )
    tile_id = F.xxhash64(
        "cell",
        F.least(stripe_id, F.col("other")),
        F.greatest(stripe_id, F.col("other")),
    )
    return replicated_df.select(tile_id.alias("tile"), "point", "fingerprint")


def _find_component_roots(
    tile_ids: np.ndarray,
    points: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the lowest row index in each row's connected component within its tile. Rows must be sorted by tile."""
    roots = np.arange(len(tile_ids))
    indices = np.arange(len(tile_ids))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    for offset in count(1):
        indices = indices[indices + offset < tile_ends[indices]]
        if not len(indices):
            return roots
        candidates = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_components(roots, matches, matches + offset)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
