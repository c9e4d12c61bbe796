"""Utilities for processing Arrow batches in Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidewatch.session import scratch_folder
from tidewatch.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the workers, unless the application has already added it."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, scratch_folder(spark, "library"))
        folder.put(_ARCHIVE_NAME, zip_buffer.getvalue())
        sc.addPyFile((folder / _ARCHIVE_NAME).path)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets that delimit its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose offset range is at most `max_size`. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that all rows with the same key are in one batch. The input must be sorted by `key`."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield buffered.slice(0, last_key_start)
            buffered = buffered.slice(last_key_start)
    if buffered is not None:
        yield buffered


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
