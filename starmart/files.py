"""File utilities for the jobs, usable on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self.path(name)))

    def names(self) -> list[str]:
        """List the directory's entry names, non-recursively."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return (
            self._fs.getContentSummary(self._root).getLength() if self.exists() else 0
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(self.path(f".draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path(self.path(name))
        ):
            raise FileExistsError(self.path(name))

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits. Intended for this application's own scratch data."""
        self._fs.deleteOnExit(self._root)


def get_total_size_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files and directories. Missing paths count as 0."""
    return sum(Folder(spark, path).size() for path in paths)


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of a file, decompressing it if its extension matches a codec."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()
