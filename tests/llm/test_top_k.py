from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import add_sentinel_columns
from tests.support import assert_matches_sql, make_df, rows_of
from tidewatch.llm import queries, queries_sql
from tidewatch.llm.top_k import quantize_vector, top_k_inner_products

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def find_top_k_brute_force(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    def drop_rows_with_nulls(vector_rows: list[tuple]) -> list[tuple]:
        return [row for row in vector_rows if None not in row and None not in row[1]]

    results = []
    for query_id, query in drop_rows_with_nulls(query_rows):
        scores = [
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in drop_rows_with_nulls(rows)
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(
    spark, query_rows: list[tuple], rows: list[tuple], k: int = 5, **options
) -> list[tuple]:
    input_dfs = (
        add_sentinel_columns(
            make_df(spark, vector_rows, SCHEMA), "score", "query", "row"
        )
        for vector_rows in (query_rows, rows)
    )
    return rows_of(top_k_inner_products(*input_dfs, k, **options))


def test_nearest_embeddings_query_matches_reference_sql(spark, data_dir):
    assert (
        assert_matches_sql(
            queries.nearest_embeddings(spark, data_dir),
            queries_sql.NEAREST_EMBEDDINGS,
            data_dir,
        )
        > 0
    )


@pytest.mark.parametrize(
    ("low", "high", "options"),
    [
        (-1, 1, {"block_components": 900}),
        (1, 50, {"n_slices": 4}),
        (2**28, 2**28 + 3, {"n_slices": 9}),
    ],
    ids=["ties in two blocks", "negative scores", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, low, high, options):
    rng = random.Random(high)
    rows = [
        (vec_id, [rng.randint(low, high) if vec_id % 3 else high for _ in range(6)])
        for vec_id in range(600)
    ]
    query_rows = [
        (vec_id, [(-1) ** vec_id * value for value in vector])
        for vec_id, vector in rows[:200]
    ]
    assert search(spark, query_rows, rows, **options) == find_top_k_brute_force(
        query_rows, rows, 5
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [4, None]),
        (None, [9, 9]),
        (4, []),
        (-5, [3]),
        (6, [1] * 5_000),
    ]
    assert search(spark, rows, rows) == find_top_k_brute_force(rows, rows, 5)


def test_handles_empty_input(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []


def test_raises_on_score_overflow(spark):
    with pytest.raises(PythonException, match="too large"):
        search(spark, [(1, [2**40])], [(2, [2**40])])


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = make_df(spark, enumerate(vectors), "id INT, vector ARRAY<FLOAT>")
    actual = rows_of(vectors_df.withColumn("vector", quantize_vector(F.col("vector"))))
    assert [vector for _, vector in actual] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]
