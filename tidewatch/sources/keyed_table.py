"""Atomic, idempotent upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sources.folders import Folder
from tidewatch.sources.outputs import store

_COMPACTED = "compacted"


class _Part(NamedTuple):
    """A data directory covering upsert versions `first` to `last`, inclusive."""

    first: int
    last: int
    change: str

    @property
    def name(self) -> str:
        return f"{self.first:09d}.{self.last:09d}.{self.change}"


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only its own rows to a new directory, then adds an empty commit marker of the same
    name to `_commits`. Data files are immutable, so a partial write leaves the table unchanged.
    Readers merge the rows of the committed directories by key.

    Compaction is tiered: every `fan_in` upserts are compacted into one directory, every `fan_in` of those
    into one, and so on. Readers therefore open few directories, and write amplification is logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 8,
    ):
        """`partition_by` must be a key column; filters on it enable partition pruning.

        An upserted row replaces the existing one, unless `merge` is given to reduce rows to one per key.
        """
        if fan_in < 2:
            raise ValueError(
                f"compaction needs at least two folders to combine, got {fan_in}"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commits = self._folder / "_commits"
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._partition_by = partition_by
        self._merge = merge or self._newest
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combined(self._current_parts())

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._parts()

    def has(self, change_id: str) -> bool:
        """Return whether the upsert identified by `change_id` has been committed."""
        return any(part.change == change_id for part in self._parts())

    def rows_of(self, change_id: str) -> DataFrame:
        """Return the rows written by a committed upsert."""
        return self._rows({part.change: part for part in self._parts()}[change_id])

    def superseded(self) -> list[str]:
        """Return the paths superseded by compaction, which a retention job can delete once readers finish."""
        active_parts = self._current_parts()
        return [
            f"{self._folder.path}/{part.name}"
            for part in self._parts()
            if part not in active_parts
        ]

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Upsert `df`, which must have unique keys. Do nothing if `change_id` is already committed."""
        if change_id == _COMPACTED or not re.fullmatch(r"[\w.-]+", change_id):
            raise ValueError(
                f"{change_id!r} cannot be the name of a change, which becomes part of a folder's name"
            )
        parts = self._parts()
        if any(part.change == change_id for part in parts):
            return
        version = max((part.last for part in parts), default=0) + 1
        self._commit(df, _Part(version, version, change_id))

        num_versions = 1
        while version % (num_versions * self._fan_in) == 0:
            num_versions *= self._fan_in
        if num_versions > 1:
            parts_to_compact = [
                part
                for part in self._current_parts()
                if part.first > version - num_versions
            ]
            self._commit(
                self._combined(parts_to_compact),
                _Part(version - num_versions + 1, version, _COMPACTED),
            )

    def _commit(self, df: DataFrame, part: _Part) -> None:
        store(
            df.select(*self._schema.names),
            self._folder.path,
            part.name,
            self._partition_by,
        )
        self._commits.put(part.name)

    def _parts(self) -> list[_Part]:
        fields = (name.split(".", 2) for name in self._commits.names())
        return [
            _Part(int(first), int(last), change_id) for first, last, change_id in fields
        ]

    def _current_parts(self) -> list[_Part]:
        """Return the most compacted parts that together cover every version exactly once."""
        parts_by_first_version = {part.first: part for part in self._parts()}
        active_parts, version = [], 1
        while version in parts_by_first_version:
            active_parts.append(parts_by_first_version[version])
            version = parts_by_first_version[version].last + 1
        return active_parts

    def _combined(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(0).select(*null_columns).filter(F.lit(False))
        if len(parts) == 1:
            return self._rows(parts[0])
        versioned_dfs = (
            self._rows(part).withColumn("_number", F.lit(part.last)) for part in parts
        )
        return self._merge(reduce(DataFrame.unionByName, versioned_dfs)).select(
            *self._schema.names
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in self._schema.names if name not in self._key)
        return df.groupBy(*self._key).agg(
            *(F.max_by(name, "_number").alias(name) for name in value_columns)
        )

    def _rows(self, part: _Part) -> DataFrame:
        part_df = self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{part.name}"
        )
        return part_df.select(*self._schema.names)
