"""Small-file operations on any Hadoop-compatible file system (HDFS, object store, local)."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    path: str
    remove: Callable[[], None]


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in any session."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return all paths matching a glob pattern, sorted by name."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def stamps(self, path: str) -> set[tuple[str, int, int]]:
        """Return the path, size and modification time of every file at or below ``path``."""
        fs, hadoop_path = self._resolve(path)
        listing = fs.listFiles(hadoop_path, True)
        stats = set()
        while listing.hasNext():
            status = listing.next()
            stats.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return stats

    def last_match(self, pattern: str) -> str | None:
        """Return the last path by name that matches a glob pattern, or None if nothing matches."""
        fs, hadoop_path = self._resolve(pattern)
        statuses = fs.globStatus(hadoop_path)
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it exists."""
        fs, target_path = self._resolve(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(target_path) and fs.rename(temp_path, target_path):
            return True
        fs.delete(temp_path, False)
        if not fs.exists(target_path):
            raise OSError(f"could not create {path}")
        return False

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a folder under ``parent``, deleted on application exit unless removed earlier."""
        path = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return TemporaryFolder(path, remove)
