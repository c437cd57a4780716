"""Lightweight helpers for any Hadoop-compatible file system. Not used to read or write table data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it with ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class UniqueFolder(Folder):
    """A randomly named subfolder. Only these folders can be deleted, since they hold no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
