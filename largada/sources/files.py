"""I/O for small metadata files, using the same Hadoop file systems that Spark uses for data."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for a location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
        return self._system.getFileStatus(self._path(unquote(uri))).getLen()

    def subfolders(self, path: str) -> list[str]:
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, parent_dir: str, prefix: str) -> ManagedDirectory:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = self._system.makeQualified(
            self._path(f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")
        )
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return ManagedDirectory(self._system, path)


class ManagedDirectory:
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, system, path):
        self._system, self._path = system, path
        self.location: str = path.toString()

    def remove(self) -> None:
        self._system.delete(self._path, True)
