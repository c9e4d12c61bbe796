"""Writers for the output tables of batch jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from tidewatch.functions.times import utc_date


def store(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as the Parquet table `name` in `output_dir` and read it back.

    A rerun overwrites that table and leaves the rest of the directory unchanged.
    """
    path = f"{output_dir}/{name}"
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
    else:
        # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned_by_day(
    events: DataFrame, output_dir: str, name: str
) -> DataFrame:
    """Write events partitioned by `day`, the UTC date of `ts`."""
    return store(
        events.withColumn("day", utc_date("ts")), output_dir, name, partition_by="day"
    ).drop("day")


def write_by_route(
    df: DataFrame, output_dir: str, routes: Mapping[str, Column]
) -> DataFrame:
    """Compute `df` once and write the rows matching each route's condition to a table named after the route."""
    df.persist()
    try:
        tables = [
            store(df.filter(condition), output_dir, name)
            for name, condition in routes.items()
        ]
    finally:
        df.unpersist()
    return reduce(DataFrame.unionByName, tables)
