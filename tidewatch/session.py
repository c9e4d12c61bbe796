"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a high-volume user's events into sessions before the shuffle. Despite its name, this applies to batch too.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Counts compress well and are then exploded into windows, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each micro-batch runs many small plans. Keep their generated code cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Reusing that code requires identical stages to share a class name and streams to share a class loader.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TABLE_CLEANUP: ContextVar[ExitStack | None] = ContextVar("table_cleanup", default=None)


def create_session_builder(app_name: str = "tidewatch") -> SparkSession.Builder:
    """Return a session builder with `SPARK_SETTINGS` applied. Master and sizing are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS)


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local mode overrides: one shuffle partition per core instead of Spark's 200, unless set explicitly."""
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It is deleted when the application exits."""
    return _create_temp_folder(spark, prefix).path


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing a Parquet table that survives executor loss.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics for planning downstream joins.
    The table is read back with `read_session`, which defaults to the session of `df`.
    """
    folder = _create_temp_folder(df.sparkSession, "step")
    if cleanup := _TABLE_CLEANUP.get():
        cleanup.callback(folder.discard)
    df.write.mode("append").parquet(folder.path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[ExitStack]:
    """On exit, delete the tables that `materialize` wrote on this thread within the context."""
    with ExitStack() as cleanup:
        token = _TABLE_CLEANUP.set(cleanup)
        try:
            yield cleanup
        finally:
            _TABLE_CLEANUP.reset(token)


class IterationTable:
    """Materialized state of an iterative computation. Each version is deleted once the next is written."""

    def __init__(self) -> None:
        self._cleanup = ExitStack()

    def replace(self, df: DataFrame) -> DataFrame:
        with temporary_tables() as cleanup:
            materialized_df = materialize(df)
            self._cleanup.close()
            self._cleanup = cleanup.pop_all()
        return materialized_df


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus `overrides`, leaving the original unaffected."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to a few items, one thread each, so their concurrent Spark jobs fully utilize the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _create_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(
        spark, f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.discard_on_exit()
    return folder


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    """Return the fallback temporary folder for local sessions with no checkpoint directory configured."""
    root = tempfile.mkdtemp(prefix="tidewatch-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
