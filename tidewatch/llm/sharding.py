"""Sharding by vector bin packing, which balances bytes, tokens and rows at once.

Identical texts form a group. Groups are sorted by their largest demand, descending, and each is assigned to the
shard whose remaining capacity has the highest dot product with its demand vector (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011).

The heuristic is sequential, so groups are processed in tiers of decreasing weight. The heaviest tier has few groups
by construction. Larger tiers are hash-partitioned into lanes of bounded size, and each lane packs its groups into
its own share of the capacity left by earlier tiers. Only per-shard loads are collected to the driver between tiers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.llm.columns import document_key, make_struct, text_or_empty, split_words
from tidewatch.llm.frames import flatten_struct
from tidewatch.llm.workers import distribute_package
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, unique_column_name
from tidewatch.session import materialize

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_LOAD_WEIGHTS = (1.5, 1.0, 1.0)
_TIER_RATIO = 64
_PARTS_PER_SHARD = 64


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    tokens: Column | None = None,
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add or replace a zero-based `shard` column and a zero-based `slot` that is contiguous within each shard.

    A row's load is its UTF-8 byte length plus one, its `tokens` (word count by default; null counts as zero) and a
    row count of one. Bytes take priority: a group goes to a shard with enough byte capacity or, if there is none,
    to the one with the most remaining. Identical texts share a shard unless their total bytes exceed the target
    shard size, in which case the group is split by `doc_id`. A single long text is never split.

    A null text is treated as empty, and `doc_id` may be null. Duplicate rows get consecutive slots. Ties go to the
    lower shard number, the result is independent of input partitioning, and empty input produces empty output.
    """
    if n_shards < 1 or groups_per_lane < 1:
        raise ValueError("n_shards and groups_per_lane must be at least 1")
    distribute_package(docs.sparkSession)
    doc_loads = _compute_document_loads(
        docs,
        F.size(split_words(text_or_empty())) if tokens is None else tokens,
        n_shards,
    )
    totals = np.array(
        [max(total or 0, 1) for total in doc_loads.agg(*_sum_load_columns()).first()],
        float,
    )
    doc_loads = doc_loads.withColumn(
        "group", _group_key(doc_loads, totals[0] / n_shards)
    )
    group_shards = _assign_groups_to_shards(
        doc_loads.groupBy("group").agg(*_sum_load_columns()),
        totals,
        n_shards,
        groups_per_lane,
    )
    n_buckets = math.ceil(totals[2] / n_shards / groups_per_lane)
    assignments = materialize(
        lookup(doc_loads, group_shards, ["group"]).select("key", "shard", "rows")
    )
    hot_keys = assignments.filter(F.col("rows") > groups_per_lane)
    return _assign_slots(docs, _with_first_slots(assignments, n_buckets), hot_keys)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each shard's rows sorted by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_into_shards(demands: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand vector to a shard, in order. The first column of both arrays is bytes."""
    free_capacity = free_capacity.copy()
    shards = np.empty(len(demands), np.int32)
    for index, demand in enumerate(demands):
        scores = np.where(
            free_capacity[:, 0] >= demand[0],
            (np.maximum(free_capacity, 0) * demand).sum(axis=1),
            -1,
        )
        best_shard = scores.argmax()
        shards[index] = (
            best_shard if scores[best_shard] >= 0 else free_capacity[:, 0].argmax()
        )
        free_capacity[shards[index]] -= demand
    return shards


def _sum_load_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _compute_document_loads(
    docs: DataFrame, tokens: Column, n_shards: int
) -> DataFrame:
    """Sum the load per document `key`, with its `text` hash and a `part` salt for splitting oversized groups."""
    columns = alias_columns(
        key=document_key(),
        text=F.xxhash64(text_or_empty()),
        part=F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS_PER_SHARD * n_shards)),
        bytes=F.octet_length(text_or_empty()) + 1,
        tokens=F.zeroifnull(tokens.cast("long")),
        rows=F.lit(1),
    )
    return materialize(
        docs.select(*columns).groupBy("key", "text", "part").agg(*_sum_load_columns())
    )


def _group_key(doc_loads: DataFrame, shard_bytes: float) -> Column:
    # Safe to collect: there are fewer oversized texts than shards.
    oversized_texts = (
        doc_loads.groupBy("text")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > shard_bytes)
    )
    is_oversized = F.col("text").isin(
        [row["text"] for row in oversized_texts.collect()]
    )
    return F.when(is_oversized, F.xxhash64("text", "part")).otherwise(F.col("text"))


def _assign_groups_to_shards(
    groups: DataFrame, totals: np.ndarray, n_shards: int, groups_per_lane: int
) -> DataFrame:
    """Assign a `shard` to each `group`, one tier at a time, heaviest first."""
    dominant_share = F.greatest(
        *(F.col(name) / float(total) for name, total in zip(_LOAD_COLUMNS, totals))
    )
    tier = F.greatest(
        F.ceil(-F.log(float(_TIER_RATIO), dominant_share * groups_per_lane)), F.lit(0)
    )
    groups = materialize(groups.withColumn("tier", tier))
    capacity = totals / n_shards
    loads = np.zeros((n_shards, len(_LOAD_COLUMNS)))
    assignments = groups.select("group", F.lit(0).alias("shard")).limit(0)
    for tier_id, n_groups in sorted(groups.groupBy("tier").count().collect()):
        free_fraction = np.maximum(1 - loads / capacity, 1e-12)
        tier_groups = groups.filter(F.col("tier") == tier_id)
        n_lanes = math.ceil(n_groups / groups_per_lane)
        tier_assignments = materialize(
            _pack_tier(
                tier_groups,
                n_lanes,
                capacity,
                free_fraction / free_fraction.sum(axis=0),
            )
        )
        for shard, *load in (
            tier_assignments.groupBy("shard").agg(*_sum_load_columns()).collect()
        ):
            loads[shard] += load
        assignments = assignments.unionByName(tier_assignments.select("group", "shard"))
    return assignments


def _pack_tier(
    groups: DataFrame,
    n_lanes: int,
    capacity: np.ndarray,
    free_capacity_shares: np.ndarray,
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS])
            / capacity
            * _LOAD_WEIGHTS
        )
        order = np.lexsort((lane["group"].to_numpy(), -demands.max(axis=1)))
        lane_capacity = free_capacity_shares * demands[order].sum(axis=0)
        return (
            lane.select(["group", *_LOAD_COLUMNS])
            .take(order)
            .append_column("shard", [pack_into_shards(demands[order], lane_capacity)])
        )

    by_lane = (
        groups.withColumn("lane", F.pmod("group", F.lit(n_lanes)))
        .repartition(n_lanes, "lane")
        .groupBy("lane")
    )
    return by_lane.applyInArrow(
        pack_lane, "group BIGINT, bytes BIGINT, tokens BIGINT, rows BIGINT, shard INT"
    )


def _with_first_slots(assignments: DataFrame, n_buckets: int) -> DataFrame:
    """Add each key's first `slot`. Slots are computed per bucket so that no task has to sort an entire shard."""
    assignments = assignments.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.lit(n_buckets))
    )
    bucket_sizes = assignments.groupBy("shard", "bucket").agg(
        F.sum("rows").alias("rows")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "start", _count_preceding_rows(Window.partitionBy("shard").orderBy("bucket"))
    ).drop("rows")
    slot = F.col("start") + _count_preceding_rows(
        Window.partitionBy("shard", "bucket").orderBy("key")
    )
    return assignments.join(bucket_offsets, ["shard", "bucket"]).withColumn(
        "slot", slot
    )


def _assign_slots(
    docs: DataFrame, first_slots: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Assign consecutive slots from each key's first slot. Hot keys are numbered per input partition to avoid skew."""
    key_col, partition_col, assignment_col = (
        unique_column_name(prefix, docs) for prefix in ("key", "part", "place")
    )

    def number_rows(
        df: DataFrame, offsets: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        joined_df = df.join(
            offsets.select(*join_keys, F.struct("shard", "slot").alias(assignment_col)),
            join_keys,
        )
        slot = (
            F.col(assignment_col)["slot"]
            + F.row_number().over(Window.partitionBy(*join_keys).orderBy(key_col))
            - 1
        )
        return flatten_struct(
            joined_df.withColumn(
                assignment_col,
                make_struct(shard=F.col(assignment_col)["shard"], slot=slot),
            ).drop(*join_keys),
            assignment_col,
        )

    keyed_df = docs.withColumn(key_col, document_key())
    first_slots = first_slots.withColumnRenamed("key", key_col)
    if hot_keys.isEmpty():
        return number_rows(keyed_df, first_slots, [key_col])
    hot_keys = materialize(hot_keys.select(F.col("key").alias(key_col)))
    # Duplicate rows differ only by physical location. Materialize the partition id to keep it stable across task retries.
    skewed_df = materialize(
        lookup(
            keyed_df.withColumn(partition_col, F.spark_partition_id()),
            hot_keys,
            [key_col],
            "left_semi",
        )
    )
    partition_counts = (
        skewed_df.groupBy(key_col, partition_col)
        .agg(F.count("*").alias("rows"))
        .join(first_slots.drop("rows"), key_col)
    )
    partition_offsets = partition_counts.withColumn(
        "slot",
        F.col("slot")
        + _count_preceding_rows(Window.partitionBy(key_col).orderBy(partition_col)),
    )
    non_skewed_df = lookup(keyed_df, hot_keys, [key_col], "left_anti")
    return number_rows(non_skewed_df, first_slots, [key_col]).union(
        number_rows(skewed_df, partition_offsets, [key_col, partition_col])
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "rows"
    )
