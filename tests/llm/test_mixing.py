from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_sentinel_columns_preserved,
    add_sentinel_columns,
    documents,
    make_edge_case_rows,
    get_query_plan,
    read_parquet_rows,
)
from tests.support import make_df, rows_of, settings
from tidewatch.llm import queries
from tidewatch.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    resample_documents,
)


def make_skewed_rows() -> list[tuple]:
    sources = ["hot"] * 6_400 + ["small"] * 400 + [None] * 1_600
    return [(doc_id, f"{doc_id:09d}", source) for doc_id, source in enumerate(sources)]


def test_poisson_quantile_inverts_cdf(spark):
    def compute_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
            if mean
            else 0
        )

    cases = list(
        product((0.0, 0.01, 1.0, 7.5, 2_000.0), (1e-9, 0.2, 0.5, 0.9, 1 - 1e-9))
    )
    df = make_df(spark, cases, "mean DOUBLE, chance DOUBLE")
    actual = rows_of(
        df.withColumn("count", poisson_quantile(F.col("mean"), F.col("chance")))
    )
    assert actual == [(*case, compute_quantile(*case)) for case in cases]


def test_poisson_resampling_matches_target_weights(spark):
    mixture = Mixture({"hot": 2, None: 6, "absent": 5}, epochs=2)
    actual = resample_documents(documents(spark, make_skewed_rows()), mixture).collect()
    assert Counter(row.source for row in actual) == pytest.approx(
        {"hot": 4_200, None: 12_600}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in actual)
    assert {(row.doc_id, row.copy, row.n_copies) for row in actual} == {
        (doc_id, copy_index, n_copies)
        for doc_id, n_copies in copy_counts.items()
        for copy_index in range(n_copies)
    }
    n_unsampled = sum(doc_id not in copy_counts for doc_id in range(6_400))
    assert n_unsampled == pytest.approx(6_400 * math.exp(-4_200 / 6_400), rel=0.05)


def test_default_weights_are_square_roots_of_source_sizes(spark):
    shares = dict(
        rows_of(
            compute_sampling_rates(documents(spark, make_skewed_rows())),
            "source",
            "target_share",
        )
    )
    assert shares == pytest.approx({"hot": 4 / 7, "small": 1 / 7, None: 2 / 7})


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs = documents(spark, make_skewed_rows())
    actual = resample_documents(docs).collect()
    assert [row.shuffle_key for row in actual] == sorted(
        row.shuffle_key for row in actual
    )
    assert sum(row.source == "hot" for row in actual[:1_000]) == pytest.approx(
        4_000 / 7, rel=0.1
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert resample_documents(docs.repartition(5)).collect() == actual
    assert rows_of(resample_documents(docs, Mixture(seed=1)), "doc_id") != sorted(
        (row.doc_id,) for row in actual
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = add_sentinel_columns(documents(spark, make_edge_case_rows()), "rate", "COPY")
    mixture = Mixture(temperature=1, epochs=12)
    actual = mix_sources(docs, mixture).collect()
    assert {row[:3] for row in actual} == set(make_edge_case_rows())
    assert_sentinel_columns_preserved(actual, "rate", "COPY")
    assert [
        rate for (rate,) in rows_of(resample_documents(docs, mixture), "rate")
    ] == pytest.approx([12] * len(actual))


def test_empty_input_and_empty_or_negative_weights(spark):
    assert resample_documents(documents(spark, [])).collect() == []
    assert (
        resample_documents(
            documents(spark, make_edge_case_rows()), Mixture({})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})


def test_query_samples_one_epoch_without_python_udfs(spark, data_dir, capsys):
    mixed = queries.source_mixture(spark, data_dir)
    input_rows = read_parquet_rows(data_dir)
    actual = rows_of(mixed, "doc_id", "text", "source")
    assert set(actual) < set(input_rows) and len(actual) == pytest.approx(
        len(input_rows), rel=0.1
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(mixed, capsys))
