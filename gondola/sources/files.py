"""Small-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

MAX_LINE_BYTES = 1024 * 1024


class HadoopFileSystem:
    """A wrapper around Hadoop's FileSystem API for listing, renaming and small text file I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.fs.Path
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file at `path`, a directory or a file."""
        return {
            entry.getPath().toString(): entry.getLen()
            for entry in self._system.listStatus(self._path(path))
            if entry.isFile() and not entry.getPath().getName().startswith((".", "_"))
        }

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str:
        """Read the first line of a plain or compressed text file, including its line ending."""
        file_path = self._path(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(file_path)
        raw_stream = self._system.open(file_path)
        buffer = b""
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
                buffer += chunk
                if len(buffer) > MAX_LINE_BYTES:
                    raise ValueError(f"the first line of {path} doesn't seem to end")
        line, line_end, _ = buffer.partition(b"\n")
        return (line + line_end).decode("utf-8-sig")

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically."""
        temp_path = self.draft_beside(path)
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.publish(temp_path, path)

    @staticmethod
    def draft_beside(path: str) -> str:
        """Return a unique, hidden temporary path in the same directory as `path`."""
        return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"

    def publish(self, temp_path: str, path: str) -> None:
        """Rename `temp_path` to `path`, failing if the destination already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not rename {temp_path} to {path}")
