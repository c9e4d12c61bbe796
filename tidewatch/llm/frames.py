"""DataFrame helpers shared by the corpus operators.

Operators work on narrow tables of keys and metrics, and join the results back to the documents last. Results are
packed into one struct with a unique column name, so they cannot collide with any other document columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import unique_column_name
from tidewatch.session import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` as the struct `name`. `lookup_df` must be unique on `key`."""
    key_col = unique_column_name("key", df)
    struct_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(name),
    )
    return lookup(df.withColumn(key_col, join_key), struct_df, [key_col], how).drop(
        key_col
    )


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that Spark does not inline it into downstream filters."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files when each query ends instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    if previous_value == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files immediately."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
