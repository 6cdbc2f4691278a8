"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ManagedFolder(NamedTuple):
    path: str
    remove: Callable[[], object]


class HadoopFileSystem:
    """A wrapper around the file system for `folder`, using the session's Hadoop configuration.

    Deleting arbitrary paths is deliberately unsupported. Only directories allocated by this class are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def modified_at(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch all paths as one string, because a Py4J call per entry would cost far more than the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def date_in_order(self, paths: list[str]) -> None:
        """Set modification times one second apart so that a file stream reads `paths` in order."""
        for index, path in enumerate(paths):
            self._system.setTimes(
                self._path(path), self.modified_at(paths[0]) + 1000 * index, -1
            )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def folder_until_exit(self, parent: str) -> str:
        """Create a randomly named directory under `parent` that is deleted when the application exits."""
        folder = f"{parent}/tillhouse-{uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def own_folder(self, parent: str) -> ManagedFolder:
        """Return a unique directory path under `parent`, with a callback that deletes it."""
        folder = f"{parent}/table-{uuid4().hex}"
        return ManagedFolder(
            folder, lambda: self._system.delete(self._path(folder), True)
        )
