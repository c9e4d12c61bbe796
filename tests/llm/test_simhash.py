from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_df, rows_of
from tidewatch.llm import queries
from tidewatch.llm.hamming_join import choose_grid_masks, find_spanning_edges
from tidewatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_components,
)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(hashes: set[int], max_distance: int):
    return (
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def find_near_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, compute_reference_simhash(text)) for doc_id, text, _ in rows]
    hashes = {value for _, value in doc_hashes}
    components = find_connected_components(
        hashes, find_pairs_within_distance(hashes, 4)
    )
    rows_with_id = sorted(
        (row for row in doc_hashes if row[0] is not None), reverse=True
    )
    min_id_by_component = {components[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_component.get(components[value]))
        for doc_id, value in doc_hashes
    ]


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in find_near_duplicates_brute_force(
            read_parquet_rows(data_dir)
        )
    )
    assert rows_of(queries.near_duplicates(spark, data_dir)) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(F.xxhash64(F.lit("É bc"))).first()[0]
    assert (
        int.from_bytes(fingerprint(" É\n BC".encode(), 4), "little", signed=True)
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "stripe_size"), [(4, 2, 1024), (4, 2, 40), (3, 8, 200)]
)
def test_hamming_join_components_match_all_pairs_comparison(
    spark, distance, segment_bits, stripe_size
):
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for step in range(900):
        base_hash = hashes[2] if step % 3 == 0 else rng.choice(hashes)
        hashes.append(
            base_hash
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    signed_hashes = set(np.array(hashes, np.uint64).view(np.int64).tolist())
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_hashes], "fingerprint BIGINT"
    )
    edges = rows_of(
        find_spanning_edges(fingerprints_df, distance, segment_bits, stripe_size)
    )
    assert find_connected_components(signed_hashes, edges) == find_connected_components(
        signed_hashes, find_pairs_within_distance(signed_hashes, distance)
    )


@pytest.mark.parametrize("n_points", [0, 10**6, 10**8, 10**11])
def test_any_four_bits_are_excluded_by_at_least_one_grid_mask(n_points):
    rng = random.Random(1)
    masks = choose_grid_masks(n_points, 4, 2)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = add_sentinel_columns(
        documents(spark, make_edge_case_rows()), "fingerprint", "component_id"
    )
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in find_near_duplicate_components(
            docs_df
        ).collect()
    ]
    assert Counter(actual) == Counter(
        find_near_duplicates_brute_force(make_edge_case_rows())
    )


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    near_duplicates = [
        (20, generate_text(5, 40_000) + " edited", "a"),
        (None, generate_text(2, 50), "twin"),
    ]
    actual = drop_near_duplicates(
        add_sentinel_columns(
            documents(spark, make_edge_case_rows() + near_duplicates), "fingerprint"
        )
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [1, 3, None, 6, 6, 7, 8, -9]
    )
    assert_sentinel_columns_preserved(actual, "fingerprint")


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_components(
            documents(spark, make_document_rows([]))
        ).collect()
        == []
    )
