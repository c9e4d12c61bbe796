from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tidewatch.llm.prefix_free import PrefixFreeParser
from tidewatch.llm.repeats import find_repeats, remove_repeats
from tidewatch.llm.workers import flatten_binary_array


def find_repeats_brute_force(rows: list[tuple], depth: int) -> list[tuple]:
    """Return the document ID, repeated byte spans and retained bytes for each row."""
    keys = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    seen, results = set(), {}
    for doc_id, data in sorted(
        set(keys), key=lambda key: (key[0] is None, key[0], sha256(key[1]).digest())
    ):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if data[start : start + depth] in seen:
                repeat_mask[start : start + depth] = b"\1" * depth
            seen.add(data[start : start + depth])
        spans = tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        results[doc_id, data] = (
            doc_id,
            spans,
            bytes(byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat),
        )
    return [results[key] for key in keys]


def summary(rows: list) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in rows
    )


def generate_overlapping_texts(seed: int, max_fragment_length: int) -> list[str]:
    """Generate texts by concatenating substrings of earlier texts, periodic runs and random characters."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 100)]

    def generate_fragment() -> str:
        length = rng.randint(1, max_fragment_length)
        source_text = rng.choice(texts)
        substring = source_text[rng.randint(0, len(source_text)) :][:length]
        periodic = (rng.choice(["a", "ab", "\0", "é.", "abcdefg"]) * length)[:length]
        return rng.choice(
            [substring, substring, periodic, "".join(rng.choices("ab\0é", k=length))]
        )

    for _ in range(150):
        texts.append("".join(generate_fragment() for _ in range(rng.randint(0, 6))))
    return rng.sample(texts, len(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=80).map(str.encode), max_size=5), st.integers(9, 30)
)
def test_phrases_cover_each_start_offset_once_with_prefix_free_suffixes(texts, depth):
    parser = PrefixFreeParser(depth)
    phrases = parser.parse(*flatten_binary_array(pa.array(texts, pa.binary())))
    starts = [
        (
            text_index,
            start,
            texts[text_index][start : trigger_offset + parser.trigger_bytes],
        )
        for text_index, trigger_offset, lead_bytes in np.column_stack(
            phrases[:3]
        ).tolist()
        for start in range(
            trigger_offset - lead_bytes,
            min(trigger_offset, len(texts[text_index]) - depth) + 1,
        )
    ]
    expected_starts = [
        (text_index, start)
        for text_index, data in enumerate(texts)
        for start in range(len(data) - depth + 1)
    ]
    assert [entry[:2] for entry in starts] == expected_starts
    suffixes = sorted({suffix for *_, suffix in starts})
    assert all(len(suffix) <= depth for suffix in suffixes)
    assert not any(
        next_suffix.startswith(suffix) for suffix, next_suffix in pairwise(suffixes)
    )


def test_repeated_bytes_query_matches_brute_force(spark, small_data_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in find_repeats_brute_force(
            read_parquet_rows(small_data_dir), 100
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert rows_of(queries.repeated_bytes(spark, small_data_dir)) == sorted(expected)
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)


@pytest.mark.parametrize(("depth", "bucket_size"), [(100, 4096), (100, 3), (17, 10)])
def test_overlapping_texts_match_brute_force_across_bucket_sizes(
    spark, depth, bucket_size
):
    rows = make_document_rows(generate_overlapping_texts(bucket_size, 3 * depth))
    actual = find_repeats(documents(spark, rows), depth, bucket_size).collect()
    assert summary(actual) == Counter(find_repeats_brute_force(rows, depth))


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(1, 60), "a"),
        (6, generate_text(4, 30), "a"),
    ]
    actual = find_repeats(
        add_sentinel_columns(documents(spark, rows), "SPANS", "kept_text")
    ).collect()
    assert summary(actual) == Counter(find_repeats_brute_force(rows, 100))
    assert all((row.kept_text is None) == (row.text is None) for row in actual)
    assert_sentinel_columns_preserved(actual)


def test_duplicate_row_count_can_exceed_bucket_size(spark):
    rows = [(1, generate_text(1, 40), "a")] * 30 + [(2, generate_text(1, 50), "a")]
    assert summary(
        find_repeats(documents(spark, rows), bucket_size=4).collect()
    ) == Counter(find_repeats_brute_force(rows, 100))


def test_removal_requires_100_bytes_in_one_document_and_respects_utf8_boundaries(spark):
    passage, other_passage = (
        sha256(seed).hexdigest() + sha256(seed * 2).hexdigest()[:36]
        for seed in (b"a", b"b")
    )
    texts = [
        f"é{passage}€",
        f"1ĩ{passage}₭2",
        f"3{passage[:99]}!",
        other_passage[:50],
        other_passage[50:],
        other_passage,
        passage,
        None,
        "",
    ]
    actual = remove_repeats(
        add_sentinel_columns(documents(spark, make_document_rows(texts)), "spans")
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        **{n: texts[n] for n in (0, 2, 3, 4, 5, 7, 8)},
        1: "12",
    }
    assert_sentinel_columns_preserved(actual, "spans")


def test_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
