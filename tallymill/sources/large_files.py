"""Random access to a large text file by line number, using a sparse index."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sinks.tables import VersionedTable, publish, read_published
from tallymill.sources.byte_ranges import FileTree
from tallymill.sources.line_numbers import LineCensus, numbered_lines
from tallymill.sources.text_source import (
    target_split_bytes,
    split_options,
    resolve_tree_uri,
)
from tallymill.workspace import scratch_scope

log = logging.getLogger(__name__)

DEFAULT_SEGMENT_LINES = 10_000


class IndexedFile:
    """A file that can be read from any line number without scanning the preceding text.

    The index table at `index_path` has one row per segment of lines, with `first_line`,
    `first_byte`, `n_lines`, `n_bytes` and `file_lines`. It stores no text. It is committed with the
    file's fingerprint (`stamp`), and is rebuilt if that changes or a different `stretch_lines` is
    given. A compressed file is not seekable, so a single task decompresses it from the start.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index_path: str,
        stretch_lines: int | None = None,
    ) -> None:
        if stretch_lines is not None and stretch_lines < 1:
            raise ValueError("stretch_lines must be positive")
        self._spark = spark
        self._uri = resolve_tree_uri(spark, path)
        tree = FileTree(self._uri)
        files = tree.files()
        if len(files) != 1:
            raise ValueError(f"{path} must be one file, but has {len(files)}")
        self._file = files[0]
        self._is_compressed = bool(tree.codec(files[0]))
        self.stamp = [self._uri, *self._file]

        commits = VersionedTable(spark, index_path).journal
        last_commit = commits.last()
        self._stretch_lines = stretch_lines or last_commit.get(
            "stretch_lines", DEFAULT_SEGMENT_LINES
        )
        if (last_commit.get("stamp"), last_commit.get("stretch_lines")) != (
            self.stamp,
            self._stretch_lines,
        ):
            log.info("indexing %s", path)
            self._build(index_path, self._stretch_lines)
        self.n_lines: int = commits.last()["n_lines"]
        self.index = read_published(spark, index_path)

    def lines(self, start: int, stop: int) -> DataFrame:
        """Return `line_no` and `line_text` for the 0-based line range [`start`, `stop`).

        Only segments containing those lines are read, with adjacent segments merged into ranges.
        """
        fraction = max(min(stop, self.n_lines) - start, 0) / max(self.n_lines, 1)
        expected_bytes = math.ceil(fraction * self._file.file_bytes)
        split_bytes = target_split_bytes(expected_bytes, split_options(self._spark))
        task_no = (
            F.lit(0)
            if self._is_compressed
            else F.expr(f"int(first_byte div {split_bytes:d})")
        )
        first_line = F.col("first_line")
        line_no = F.col("line_no")
        ranges = (
            self.index.where(
                (first_line > start - self._stretch_lines) & (first_line < stop)
            )
            .groupBy(task_no.alias("task_no"))
            .agg(
                F.min("first_byte").alias("start"),
                F.max(F.col("first_byte") + F.col("n_bytes")).alias("end"),
                F.min(first_line).alias("first_line"),
                F.max("file_lines").alias("file_lines"),
            )
            .withColumns(
                {name: F.lit(value) for name, value in self._file._asdict().items()}
            )
            .repartitionById(expected_bytes // split_bytes + 1, "task_no")
        )
        numbered = numbered_lines(self._uri, ranges).select(line_no, "line_text")
        return numbered.where((line_no >= start) & (line_no < stop))

    def _build(self, index_path: str, stretch_lines: int) -> None:
        with scratch_scope():
            line_counts = LineCensus(self._spark, self._uri)
            if line_counts.any_fault:
                raise OSError(line_counts.any_fault)
            # Sort by first_line so that readers can prune row groups using their statistics.
            segments = (
                line_counts.stretches(stretch_lines)
                .drop("file_path")
                .orderBy("first_line")
            )
            metadata = {
                "stamp": self.stamp,
                "stretch_lines": stretch_lines,
                "n_lines": line_counts.n_lines,
            }
            publish(segments, index_path, **metadata)
