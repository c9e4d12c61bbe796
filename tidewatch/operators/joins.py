"""Joins that tolerate key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.rows import alias_columns, unique_column_name


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must be unique on the join keys.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come
    directly from a shuffle. A side that was just grouped by the join key does not. Adding the key's
    hash to the join keys forces a separate shuffle on each side. Spark still broadcasts the lookup
    table instead if it turns out to be small.
    """
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise ValueError(
            f"equal keys have equal hashes only if their types are equal, and those of {on} differ"
        )
    hash_col = unique_column_name("hash", df, lookup_df)
    key_hash = F.xxhash64(*on)
    return (
        df.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [hash_col, *on], how)
        .drop(hash_col)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not force a group into one task."""
    return lookup(df, df.groupBy(*keys).agg(*alias_columns(**aggregates)), keys)
