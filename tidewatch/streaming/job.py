"""Streaming job lifecycle: queries, checkpoints, outputs and end-of-input handling."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions.times import duration_to_micros
from tidewatch.session import get_local_settings
from tidewatch.sources.folders import Folder
from tidewatch.streaming.intake import (
    InputProgress,
    StreamInput,
    IngestionManager,
    Ranges,
    Transform,
    unchanged,
)

FILES, CONSOLE = "files", "console"
SINKS = (FILES, CONSOLE)

# Defaults for settings that the session does not already define.
STREAM_SETTINGS = {
    # Use RocksDB because state can outgrow the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle, so that a single task does not have to merge all of a hot user's events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Otherwise each of a micro-batch's many small plans is rendered in full, and again after every stage.
    "spark.sql.ui.explainMode": "simple",
}
# On a local path, Spark's default manager spawns several processes for every checkpoint file that it renames.
LOCAL_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_COUNT_STATE_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Restart the queries after this many ranges, so that their inboxes can be cleared and file listing stays fast.
_RANGES_PER_INBOX = 30

# Jobs in different threads share the session's settings and its single Python callback channel.
_SESSION_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]
PendingCounter = Callable[[Column], int]


class StreamJob:
    """A group of streaming queries that run together and keep their checkpoints and outputs in one folder.

    Add queries to a job, then call `follow`, `catch_up` or `finish`. The queries must either all read streams
    from `watermarked`, or all read their sources directly. A job recreated on the same folder resumes from
    its checkpoints. File outputs are exactly-once across restarts, while the console may print the
    interrupted micro-batch a second time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sink: str = FILES,
        count_state: bool = False,
        ranges: Ranges = Ranges(),
    ):
        """`count_state` enables pending row counts in the lag report. It nearly doubles the cost of state."""
        if sink not in SINKS:
            raise ValueError(f"the sink must be one of {SINKS}, got {sink!r}")
        self.spark = spark
        self.folder = Folder(spark, folder)
        # Called each time the job finishes processing its ingested input.
        self.on_progress: Callable[[], None] = lambda: None
        # Number of state rows across all queries after the last range, if `count_state` is enabled.
        self.pending_rows: int | None = None
        self._sink = sink
        self._count_state = count_state
        self._intake = IngestionManager(
            spark, self.folder / "_intake", ranges, self.store
        )
        self._readers: dict[str, DataStreamWriter] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        self._pending_counters: dict[str, PendingCounter] = {}
        self._running = False
        self._stopping = threading.Event()

    def watermarked(
        self,
        source: StreamInput,
        delay: str,
        keep: Column,
        due: Column | None = None,
        pre_aggregate: Transform = unchanged,
    ) -> DataFrame:
        """Return an ordered, watermarked stream of the events that match `keep`.

        The watermark trails the maximum event time, measured before filtering, by `delay`. An event is late if
        the watermark had reached its timestamp (or `due`, if given) before it arrived. Late events are copied to
        the output `late/<input>`. `pre_aggregate` may combine events before the queries read them, and must
        return a `ts` column. The stream includes end-of-input markers, with nulls in every other column.
        """
        stage_batch = partial(self._intake.stage, source.name)
        self._add(
            self._readers,
            f"read-{source.name}",
            _build_foreach_batch_writer(source.rows, stage_batch, "append"),
        )
        return self._intake.add(
            source, delay, keep, F.col("ts") if due is None else due, pre_aggregate
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Add a query that appends a stream to the output `name`."""
        if self._sink == CONSOLE:
            self.for_each_batch(name, rows, lambda batch_df, _: _print_rows(batch_df))
        else:
            self._add(
                self._writers,
                name,
                rows.writeStream.format("parquet").option(
                    "path", (self.folder / name).path
                ),
            )

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        count_pending: PendingCounter | None = None,
    ) -> None:
        """Add a query that passes each micro-batch and its ID to `handler`, which must be idempotent.

        If the query keeps its pending rows outside the state store, `count_pending` counts them at a given watermark.
        """
        self._add(self._writers, name, _build_foreach_batch_writer(rows, handler, mode))
        if count_pending is not None:
            self._pending_counters[name] = count_pending

    def write(
        self,
        name: str,
        rows: DataFrame,
        batch_id: int,
        text: Column | str | None = None,
        keep: bool = False,
    ) -> None:
        """Write one micro-batch to the output `name`. Retrying the batch overwrites its files.

        The console prints only `text`, if given. With `keep`, the rows are written to files regardless of the sink.
        """
        if self._sink == FILES or keep:
            self.store(name, rows, batch_id)
        if self._sink == CONSOLE:
            _print_rows(rows if text is None else rows.select(text))

    def store(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Like `write`, but write only to files, regardless of the job's sink."""
        rows.write.mode("overwrite").parquet(
            f"{self.folder.path}/{name}/batch={batch_id}"
        )

    def output(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a file output. With a `schema` this works even before anything has been written to it."""
        folder = self.folder / name
        if schema is None:
            return self.spark.read.parquet(folder.path).drop("batch")
        folder.create()
        return self.spark.read.schema(schema).parquet(folder.path).drop("batch")

    def follow(self, interval: str = "5 seconds") -> None:
        """Process the available input, then new input as it arrives, until `stop` is called or a query fails."""
        self._refuse_if_finished()
        self._take_in()
        with self._started(
            self._sources(), processingTime=interval
        ) as source_queries, self._processing() as process:
            process()
            while not self._stopping.wait(
                duration_to_micros(interval) / duration_to_micros("1 second")
            ):
                if any(query.awaitTermination(0.001) for query in source_queries):
                    break
                process()
        self._stopping.clear()

    def stop(self) -> None:
        """Signal `follow`, from another thread, to return once it has processed its ingested input."""
        self._stopping.set()

    def catch_up(self) -> None:
        """Process the available input and stop. State that the watermark has not passed stays pending."""
        self._refuse_if_finished()
        self._take_in()
        with self._processing() as process:
            process()

    def finish(self) -> None:
        """Process the available input, mark it as complete, and flush all pending state."""
        if not self._intake.has_ended():
            self._take_in()
        with self._processing() as process:
            process(end=True)

    def accounts(self) -> dict[str, InputProgress]:
        """Return each input's running totals. An idle job first stages the available input to measure its backlog."""
        if self._readers and not self._running and not self._intake.has_ended():
            self._take_in()
        return self._intake.accounts()

    def _add(
        self, writers: dict[str, DataStreamWriter], name: str, writer: DataStreamWriter
    ) -> None:
        if name in self._readers or name in self._writers:
            raise ValueError(f"the job already has a query named {name!r}")
        writers[name] = writer.option(
            "checkpointLocation", f"{self.folder.path}/_checkpoints/{name}"
        )

    def _refuse_if_finished(self) -> None:
        if self._intake.has_ended():
            raise RuntimeError(
                f"the job in {self.folder.path} was finished and would drop all new input as late"
            )

    def _sources(self) -> Mapping[str, DataStreamWriter]:
        """Return the writers for the queries that read the job's sources."""
        return self._readers or self._writers

    def _take_in(self) -> None:
        with self._started(self._sources(), availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    @contextmanager
    def _processing(self) -> Iterator[Callable[..., None]]:
        """Yield a function that runs the staged input through the queries, which stay active between calls."""
        stack, queries, n_delivered = ExitStack(), [], 0

        def process(end: bool = False) -> None:
            nonlocal queries, n_delivered
            for _ in self._intake.deliveries(end):
                if n_delivered % _RANGES_PER_INBOX == 0:
                    stack.close()
                    stack.callback(self._intake.clear_inboxes)
                    queries = stack.enter_context(
                        self._started(self._writers, processingTime="0 seconds")
                    )
                n_delivered += 1
                self._await(queries)
            self.on_progress()

        self._running = True
        try:
            with stack:
                yield process
        finally:
            self._running = False

    def _await(self, queries: list[StreamingQuery]) -> None:
        for query in queries:
            query.processAllAvailable()
            if not query.isActive:
                raise query.exception() or RuntimeError(
                    f"a query of the job in {self.folder.path} was stopped"
                )
        if self._count_state:
            self.pending_rows = sum(map(self._pending_in, self._writers, queries))

    def _pending_in(self, name: str, query: StreamingQuery) -> int:
        progress = query.lastProgress
        if not progress or not progress.stateOperators:
            return 0
        if name in self._pending_counters:
            return self._pending_counters[name](
                F.lit(progress.eventTime["watermark"]).cast("timestamp")
            )
        return sum(state.numRowsTotal for state in progress.stateOperators)

    @contextmanager
    def _started(
        self, writers: Mapping[str, DataStreamWriter], **trigger
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            with _SESSION_LOCK, _temporary_stream_settings(
                self.spark, self._default_settings()
            ):
                for writer in writers.values():
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            yield queries

    def _default_settings(self) -> dict[str, str]:
        settings = {
            **STREAM_SETTINGS,
            **get_local_settings(self.spark),
            _COUNT_STATE_SETTING: str(self._count_state),
        }
        return (
            {**settings, **LOCAL_FOLDER_SETTINGS}
            if self.folder.is_local()
            else settings
        )


def _build_foreach_batch_writer(
    rows: DataFrame, handler: BatchHandler, mode: str
) -> DataStreamWriter:
    with _SESSION_LOCK:
        return rows.writeStream.outputMode(mode).foreachBatch(handler)


@contextmanager
def _temporary_stream_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset settings. Queries copy the session's settings when they start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _print_rows(rows: DataFrame) -> None:
    """Print every row in full, fetching one partition at a time. Spark's console sink would truncate the output."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
