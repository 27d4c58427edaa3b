"""Basic file operations on any file system that Spark supports."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.path = os.fspath(self.path)

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if the path is a file or does not exist."""
        file_system, path = self._resolve()
        if not file_system.isDirectory(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def make_folder(self) -> str:
        """Create this directory if it does not exist and return its fully qualified URI."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return file_system.makeQualified(path).toString()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text_at_once(self, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        file_system, path = self._resolve()
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        if not file_system.rename(temp_file._resolve()[1], path):
            raise OSError(f"Could not create {self.path}")

    def read_chunks(self, chunk_size: int = 2**13) -> Iterator[bytes]:
        """Lazily yield the file's contents in chunks, decompressing based on the file extension."""
        file_system, path = self._resolve()
        codec_factory = (
            self.spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                file_system.getConf()
            )
        )
        codec = codec_factory.getCodec(path)
        stream = (
            file_system.open(path)
            if codec is None
            else codec.createInputStream(file_system.open(path))
        )
        try:
            while chunk := bytes(stream.readNBytes(chunk_size)):
                yield chunk
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
