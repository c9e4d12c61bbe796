"""Row-level helpers shared by the other operators."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring they are evaluated only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that uses it. Filters on
    a generator's output cannot be pushed below it, so a single-row generator acts as a barrier.
    """
    computed = rows.withColumn(
        "_computed", F.array(F.struct(*alias_columns(**columns)))
    )
    return computed.select(*rows.columns, F.inline_outer("_computed"))
