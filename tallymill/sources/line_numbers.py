"""Assign line numbers in files of any size, without shuffling or copying their text.

A first pass counts the lines in each byte range. A running sum per file gives each range its first
line number, after which every range can be read and numbered independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.running import GroupAggregate, RunningSum, add_window_measures
from tallymill.operators.slicing import Slices
from tallymill.operators.word_counts import sum_or_zero
from tallymill.sources.byte_ranges import FileTree, LineBlock, TextFile
from tallymill.sources.text_source import RANGE_SCHEMA, scan
from tallymill.workspace import materialize

NOT_UTF8 = "not valid UTF-8"

_NUMBERED_LINES_SCHEMA = (
    "file_path string, line_no bigint, last_idx bigint, line_text string"
)
_SEGMENTS_SCHEMA = (
    "file_path string, first_line bigint, first_byte bigint, n_lines bigint, n_bytes bigint,"
    " file_lines bigint"
)


class LineCensus:
    """Eagerly computed line counts for the tree at `uri` (see `text_source.resolve_tree_uri`)."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._uri = uri
        range_counts = materialize(
            scan(spark, uri, RANGE_SCHEMA, rows="ranges"), "ranges"
        )
        n_ranges, self._n_tasks, self.n_lines, self.any_fault = range_counts.agg(
            F.count("*"), F.max("task_no") + 1, sum_or_zero("n_lines"), F.max("fault")
        ).first()
        self._ranges = add_window_measures(
            range_counts,
            Slices.sample(range_counts, "start", key="file_path", n_rows=n_ranges),
            end_line=RunningSum(F.col("n_lines")),
            file_lines=GroupAggregate(F.sum, F.col("n_lines")),
            reason=GroupAggregate(
                F.max, F.coalesce("fault", F.when(~F.col("is_utf8"), NOT_UTF8))
            ),
        ).withColumn("first_line", F.col("end_line") - F.col("n_lines"))

    def unreadable(self) -> DataFrame:
        """Return (file_path, reason) for each file that can't be fully read as UTF-8."""
        first_ranges = self._ranges.where(F.isnotnull("reason") & (F.col("start") == 0))
        return first_ranges.select("file_path", "reason")

    def lines(self) -> DataFrame:
        """Return the `numbered_lines` of all readable files."""
        return numbered_lines(
            self._uri, self._as_tasks(self._ranges.where(F.isnull("reason")))
        )

    def stretches(self, segment_lines: int) -> DataFrame:
        """Return the start offset and byte size of each segment of `segment_lines` lines.

        Each range computes partial statistics for its segments, so only those are shuffled.
        """

        def compute_segment_stats(
            row: dict, line_no: int, lines: LineBlock
        ) -> Sequence:
            n_lines = len(lines.texts)
            starts = np.arange(
                line_no - line_no % segment_lines, line_no + n_lines, segment_lines
            )
            split_indices = np.append(np.maximum(starts - line_no, 0), n_lines)
            bounds = lines.bounds[split_indices]
            path, total = (
                pa.repeat(row[key], len(starts)) for key in ("file_path", "file_lines")
            )
            return (
                path,
                starts,
                bounds[:-1],
                np.diff(split_indices),
                np.diff(bounds),
                total,
            )

        return (
            _map_line_blocks(
                self._uri,
                self._as_tasks(self._ranges),
                _SEGMENTS_SCHEMA,
                compute_segment_stats,
            )
            .groupBy("file_path", "first_line")
            .agg(
                F.min("first_byte").alias("first_byte"),
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_bytes").alias("n_bytes"),
                F.max("file_lines").alias("file_lines"),
            )
        )

    def _as_tasks(self, ranges: DataFrame) -> DataFrame:
        return ranges.repartitionById(self._n_tasks or 1, "task_no")


def numbered_lines(uri: str, ranges: DataFrame) -> DataFrame:
    """Return (file_path, line_no, last_idx, line_text) for each line in `ranges`.

    Each range is read by the task that processes its partition. It must have the `TextFile` fields
    plus `start`, `end`, `first_line` and `file_lines`.
    """

    def add_line_numbers(row: dict, line_no: int, lines: LineBlock) -> Sequence:
        n_lines = len(lines.texts)
        path, last_idx = (
            pa.repeat(v, n_lines) for v in (row["file_path"], row["file_lines"] - 1)
        )
        return path, np.arange(line_no, line_no + n_lines), last_idx, lines.texts

    return _map_line_blocks(uri, ranges, _NUMBERED_LINES_SCHEMA, add_line_numbers)


def _map_line_blocks(
    uri: str,
    ranges: DataFrame,
    schema_ddl: str,
    convert: Callable[[dict, int, LineBlock], Sequence],
) -> DataFrame:
    """Apply `convert` to each block of lines, also passing its range and first line number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = TextFile(*map(row.get, TextFile._fields))
            line_no = row["first_line"]
            for lines in tree.lines(file, row["start"], row["end"]):
                yield pa.record_batch(
                    list(convert(row, line_no, lines)), schema=arrow_schema
                )
                line_no += len(lines.texts)

    return ranges.mapInArrow(read_ranges, schema_ddl)
