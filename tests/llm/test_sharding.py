from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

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
from tidewatch.llm.sharding import assign_shards, pack_into_shards, write_shards


def compute_shard_imbalance(rows: list, weight_fn, n_shards: int) -> float:
    """Return the difference between the maximum and minimum shard loads, divided by the mean load."""
    loads = np.bincount(
        [row.shard for row in rows], [weight_fn(row) for row in rows], n_shards
    )
    assert len(loads) == n_shards
    return np.ptp(loads) / loads.mean()


def assert_contiguous_slots(rows: list) -> None:
    row_counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def get_shards_by_text(rows: list) -> dict:
    shards = defaultdict(set)
    for row in rows:
        shards[row.text or ""].add(row.shard)
    return shards


def size(row) -> int:
    return len((row.text or "").encode()) + 1


def test_packing_maximizes_dot_product_of_demand_and_remaining_capacity():
    capacity = np.array([[5.0, 1, 1], [4, 4, 1], [1, 9, 9]])
    demands = np.array([[2.0, 2, 0], [1, 0, 1], [2, 0, 0], [9, 0, 0]])
    assert pack_into_shards(demands, capacity).tolist() == [1, 2, 0, 0]


def test_sharding_query_balances_bytes_and_rows(spark, data_dir):
    actual = queries.balanced_shards(spark, data_dir).collect()
    texts = {doc_id: text.encode() for doc_id, text, _ in read_parquet_rows(data_dir)}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in actual) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    assert (
        compute_shard_imbalance(actual, lambda row: row.size, 16) < 0.01
        and compute_shard_imbalance(actual, lambda row: 1, 16) < 0.1
    )
    assert_contiguous_slots(actual)


def test_parallel_packing_balances_bytes_tokens_and_rows_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    texts = [
        f"{n} " + rng.choice(["a ", "longword" * 4 + " "]) * int(rng.expovariate(0.02))
        for n in range(3_000)
    ]
    docs_df = documents(spark, make_document_rows(texts))
    actual = assign_shards(docs_df, n_shards=4, groups_per_lane=400).collect()
    assert all(
        compute_shard_imbalance(actual, weight_fn, 4) < 0.03
        for weight_fn in (size, lambda row: len(row.text.split()), lambda row: 1)
    )
    assert_contiguous_slots(actual)
    assert sorted(actual) == sorted(
        assign_shards(docs_df.repartition(5), n_shards=4, groups_per_lane=400).collect()
    )


@pytest.mark.parametrize(
    ("hot", "divided"),
    [(generate_text(0, 50), True), (None, False)],
    ids=["long", "null"],
)
def test_shards_stay_balanced_when_a_third_of_rows_are_duplicates(spark, hot, divided):
    rows = make_document_rows(
        [hot] * 500 + [generate_text(n, 50) for n in range(1, 1_001)]
    )
    actual = assign_shards(documents(spark, rows), n_shards=8).collect()
    assert compute_shard_imbalance(actual, size, 8) < 0.03
    assert (len(get_shards_by_text(actual)[hot or ""]) > 1) == divided
    assert_contiguous_slots(actual)


def test_duplicates_across_partitions_get_consecutive_slots(spark):
    rows = (
        [(None, "again", "a")] * 150
        + [(1, None, "b")] * 120
        + make_document_rows(generate_text(n, 20) for n in range(180))
    )
    docs_df = add_sentinel_columns(documents(spark, rows).repartition(5), "_part")
    actual = assign_shards(docs_df, n_shards=3, groups_per_lane=100).collect()
    slots = sorted(row.slot for row in actual if row.text == "again")
    assert slots == list(range(slots[0], slots[0] + 150))
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert_contiguous_slots(actual)
    assert_sentinel_columns_preserved(actual)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = add_sentinel_columns(
        documents(spark, make_edge_case_rows()), "Shard", "slot"
    )
    actual = assign_shards(docs_df, n_shards=3, tokens=F.length("text")).collect()
    assert Counter(row[:3] for row in actual) == Counter(make_edge_case_rows())
    assert all(len(shards) == 1 for shards in get_shards_by_text(actual).values())
    assert_contiguous_slots(actual)
    assert_sentinel_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, [])).collect() == []


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    sharded_df = spark.range(100).select(
        (F.col("id") % 2).alias("shard"), (49 - F.floor(F.col("id") / 2)).alias("slot")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))
    assert len(rows_of(spark.read.parquet(str(tmp_path / "shards")))) == 100
