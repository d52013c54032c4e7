"""Helpers for marker files, manifests and directory listings on Hadoop-compatible file systems."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system, resolved from its URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._fs.exists(self._new_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f".{uuid4().hex}"
        stream = self._fs.create(self._new_path(self._root, temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source_name: str, target_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        source, target = (
            self._new_path(self._root, name) for name in (source_name, target_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(posixpath.join(self._root.toString(), target_name))
