"""State persisted between micro-batches, in tables alongside the job's checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidewatch.sources.folders import Folder

_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


class BatchStateStore:
    """Stores one state snapshot per micro-batch, in directories named by batch ID.

    A retried batch sees the same input state, because it loads state only from earlier batches.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written: list[Folder] = []

    def latest(self, before: int | None = None) -> str | None:
        """Return the path of the latest snapshot, optionally `before` a batch ID, or None if there is none."""
        batch_ids = [
            batch_id
            for batch_id in map(int, self._folder.names())
            if before is None or batch_id < before
        ]
        return (self._folder / str(max(batch_ids))).path if batch_ids else None

    def joined_with(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = self.latest(before=batch_id)
        return df if path is None else df.unionByName(_read_with_same_schema(df, path))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch to a new snapshot, computing it once, and return its union with the previous state."""
        self.save(batch_df, batch_id)
        return self.joined_with(
            _read_with_same_schema(batch_df, (self._folder / str(batch_id)).path),
            batch_id,
        )

    def pass_on(self, batch_df: DataFrame, batch_id: int, condition: Column) -> None:
        """Append the previous state rows that match `condition` to the snapshot started by `take_in`."""
        if path := self.latest(before=batch_id):
            _write_parquet(
                _read_with_same_schema(batch_df, path).filter(condition),
                self._folder / str(batch_id),
                "append",
            )

    def save(self, df: DataFrame, batch_id: int) -> None:
        target = self._folder / str(batch_id)
        target.create()
        _write_parquet(df, target, "overwrite")
        self._written = [
            folder for folder in self._written if folder.path != target.path
        ] + [target]
        # Keep the previous snapshot in case this batch is retried. Delete older snapshots from this run.
        while len(self._written) > 2:
            self._written.pop(0).discard()


def _write_parquet(df: DataFrame, folder: Folder, mode: str) -> None:
    """Write Parquet with TIMESTAMP_MICROS, which unlike Spark's default lets time filters skip files and pages."""
    # Each streaming query has its own session, so this setting does not affect other writers.
    conf = df.sparkSession.conf
    previous_type = conf.get(_TIMESTAMP_TYPE_SETTING)
    conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
    try:
        df.write.mode(mode).parquet(folder.path)
    finally:
        conf.set(_TIMESTAMP_TYPE_SETTING, previous_type)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
