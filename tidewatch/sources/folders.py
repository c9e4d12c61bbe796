"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """Hadoop path wrapper for file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._locate = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._locate(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._location, child._made_here = self._locate(child.path), False
        return child

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, including mounted volumes."""
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create(self) -> None:
        if not self.exists():
            self._made_here = self._files.mkdirs(self._location)

    def put(self, name: str, content: str | bytes = "") -> None:
        """Write a small file into the folder."""
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def get(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._files.open((self / name)._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: Folder) -> Folder:
        """Rename the folder to `target`, which must not exist. Responsibility for cleanup transfers to `target`."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")
        target._made_here, self._made_here = self._made_here, False
        return target

    def discard(self) -> None:
        """Delete the folder if this instance created it. Pre-existing folders are left in place."""
        if self._made_here:
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits, if this instance created it."""
        if self._made_here:
            self._files.deleteOnExit(self._location)
