"""Small-file I/O on any file system that Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class ParsedPath(NamedTuple):
    scheme: str
    authority: str
    path: str


class HadoopPath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._path_class(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def resolve(self) -> ParsedPath:
        """Resolve this path against the default file system and any mount table."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        uri = self._file_system.resolvePath(self._hadoop_path).toUri()
        return ParsedPath(uri.getScheme(), uri.getAuthority() or "", uri.getPath())

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_paths(self) -> Iterator[str]:
        """Recursively yield the directories and non-empty files that Spark's readers ignore."""
        glob_path = self._hadoop_path
        while self._file_system.globStatus(glob_path.suffix("/*")):
            for entry in self._file_system.globStatus(glob_path.suffix("/[_.]*")):
                if entry.isDirectory() or entry.getLen():
                    yield entry.getPath().toString()
            glob_path = glob_path.suffix("/[^_.]*")

    def size_in_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def can_concat(self) -> bool:
        return self._file_system.hasPathCapability(
            self._hadoop_path, _CONCAT_CAPABILITY
        )

    def create_by_concat(self, parts: Sequence[HadoopPath]) -> None:
        """Create this file with native concat. The parts must be its siblings and are deleted."""
        paths = self.spark.sparkContext._gateway.new_array(self._path_class, len(parts))
        paths[:] = [part._hadoop_path for part in parts]
        # Some stores append to the target and others overwrite it. An empty target works for both.
        self._file_system.create(self._hadoop_path, False).close()
        self._file_system.concat(self._hadoop_path, paths)

    def create_joined(self, parts: Iterable[HadoopPath]) -> None:
        """Create this file by streaming the bytes of the parts."""
        with closing(
            self._file_system.create(self._hadoop_path, False)
        ) as output_stream:
            for part in parts:
                with closing(part._file_system.open(part._hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid4().hex}.draft")
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedDirectory(HadoopPath):
    """A new, uniquely named directory. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
