"""The `text_ranges` data source, which reads all files in a tree in parallel by byte range.

Spark's built-in text source treats its path as a glob, skips names starting with '_' or '.',
strips byte-order marks and doesn't expose line offsets. This source has none of those limitations.

    register(spark)
    spark.read.load("file:///data/texts", "text_ranges")

Rows follow LINE_SCHEMA, or the subset of its columns given in the read schema. With the option
`rows=ranges`, the source returns one RANGE_SCHEMA row per range and sends no text to Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tallymill.filesystem import HadoopPath
from tallymill.sources.byte_ranges import ByteRange, FileTree

LINE_SCHEMA = "file_path string, first_byte bigint, line_text string"
# `end` is null for a file's last range. `fault` holds the error message if a range can't be read.
RANGE_SCHEMA = (
    "file_path string, file_bytes bigint, changed_ns bigint, start bigint, end bigint, task_no int,"
    " n_lines bigint, is_utf8 boolean, fault string"
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_DEFAULT_OPTIONS = {"max_range_bytes": 2**27, "open_cost_bytes": 2**22, "min_tasks": 1}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register(spark: SparkSession) -> None:
    """Register the data source with the session, unless it is already registered."""
    if spark not in _registered_sessions:
        spark.dataSource.register(TextRangeDataSource)
        _registered_sessions.add(spark)


def resolve_tree_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` in the session to a URI that tasks can open, without glob expansion."""
    scheme, authority, literal_path = HadoopPath(spark, path).resolve()
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(literal_path)}"


def split_options(spark: SparkSession) -> dict[str, int]:
    """Return the file splitting and packing options the session uses for built-in sources."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return {
        "max_range_bytes": sql_conf.filesMaxPartitionBytes(),
        "open_cost_bytes": sql_conf.filesOpenCostInBytes(),
        "min_tasks": spark.sparkContext.defaultParallelism,
    }


def target_split_bytes(n_bytes: int, options: Mapping[str, int]) -> int:
    """Return the target number of bytes per task for an input of `n_bytes`."""
    task_bytes = max(
        math.ceil(n_bytes / options["min_tasks"]), options["open_cost_bytes"], 1
    )
    return min(task_bytes, options["max_range_bytes"])


def pack_ranges(
    ranges: Iterable[ByteRange], max_bytes: float, open_cost: int = 0
) -> list[list[ByteRange]]:
    """Pack consecutive ranges into groups of up to `max_bytes`, adding `open_cost` between them."""
    groups, cost = [[]], 0
    for byte_range in ranges:
        if groups[-1] and cost + byte_range.n_bytes > max_bytes:
            groups.append([])
            cost = 0
        groups[-1].append(byte_range)
        cost += byte_range.n_bytes + open_cost
    return groups


def scan(
    spark: SparkSession, uri: str, schema: str = LINE_SCHEMA, **options: str
) -> DataFrame:
    """Read the tree at `uri` (see `resolve_tree_uri`) with the session's `split_options`."""
    register(spark)
    return spark.read.load(
        uri, TextRangeDataSource.name(), schema, **split_options(spark), **options
    )


class TextRangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "text_ranges"

    def schema(self) -> str:
        return RANGE_SCHEMA if self._gives_ranges() else LINE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        sizes = {
            name: int(self.options.get(name, n)) for name, n in _DEFAULT_OPTIONS.items()
        }
        reader_cls = _RangeReader if self._gives_ranges() else _LineReader
        return reader_cls(self.options["path"], sizes, schema.names)

    def _gives_ranges(self) -> bool:
        return self.options.get("rows") == "ranges"


@dataclass
class _RangePartition(InputPartition):
    number: int
    ranges: list[ByteRange]


@dataclass
class _BaseReader(DataSourceReader):
    uri: str
    sizes: dict[str, int]
    columns: list[str]

    def partitions(self) -> list[_RangePartition]:
        """Plan partitions by splitting large uncompressed files and packing small ones together."""
        tree = FileTree(self.uri)
        open_cost = self.sizes["open_cost_bytes"]
        files = tree.files()
        split_bytes = target_split_bytes(
            sum(file.file_bytes + open_cost for file in files), self.sizes
        )
        return [
            _RangePartition(*task)
            for task in enumerate(
                pack_ranges(tree.ranges(files, split_bytes), split_bytes, open_cost)
            )
        ]


class _LineReader(_BaseReader):
    def read(self, partition: _RangePartition) -> Iterator[pa.RecordBatch]:
        tree = FileTree(self.uri)
        for file, start, end in partition.ranges:
            for texts, bounds in tree.lines(file, start, end):
                columns = {"first_byte": bounds[:-1], "line_text": texts}
                if "file_path" in self.columns:
                    columns["file_path"] = pa.repeat(file.file_path, len(texts))
                yield pa.record_batch({name: columns[name] for name in self.columns})


class _RangeReader(_BaseReader):
    def read(self, partition: _RangePartition) -> Iterator[tuple]:
        tree = FileTree(self.uri)
        for file, start, end in partition.ranges:
            n_lines, is_utf8, error_message = 0, True, None
            try:
                for texts, _ in tree.lines(file, start, end):
                    n_lines, is_utf8 = n_lines + len(texts), is_utf8 and _is_utf8(texts)
            except OSError as error:
                error_message = str(error)
            yield *file, start, end, partition.number, n_lines, is_utf8, error_message


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
