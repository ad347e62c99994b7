"""Directory listing and marker file helpers for any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, in the format Spark uses to report file paths."""
        return self._system.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return ``path`` as a ``pyarrow.fs`` URI, for tasks that open files directly."""
        scheme, location = self.qualified(path).split(":", 1)
        return f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, folder: str) -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._path(folder))

    def create_temporary(self, folder: str) -> None:
        """Create a new directory that is deleted recursively when the application exits."""
        if self.exists(folder):
            raise FileExistsError(f"{folder} is already there")
        self.create(folder)
        self._system.deleteOnExit(self._path(folder))

    def create_atomically(self, path: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was created by another writer")
