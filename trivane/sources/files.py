"""Small-file I/O on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations on the direct children of a directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, never overwriting an existing one."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(self._path, name)
