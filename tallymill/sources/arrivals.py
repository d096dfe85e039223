"""Stream lines from files that arrive under a folder, including hidden files.

Spark's built-in text stream ignores names like `_*` and `.*`, strips byte-order marks and reads
each file in a single batch regardless of size. This source scans the folder, splits new files into
byte ranges and records them in small Parquet manifests, one per micro-batch. Spark streams the
manifests, so its checkpoint ensures each range is processed once, and tasks read the text directly.

Files are identified by path and ingested once they are non-empty, so they should be written
atomically.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.filesystem import HadoopPath, ManagedDirectory
from tallymill.sources import text_source
from tallymill.sources.byte_ranges import (
    ByteRange,
    FileChangedError,
    FileTree,
    TextFile,
)

log = logging.getLogger(__name__)

# Names that Spark and Hadoop use for in-progress writes and internal metadata.
IN_PROGRESS_NAME_PATTERN = (
    r"_temporary|_spark_metadata|\.spark-staging-.*|.*\._COPYING_(\.crc)?"
)

_FILE_SCHEMA = "file_path string, file_bytes bigint, changed_ns bigint"
_MANIFEST_SCHEMA = (
    "file_path string, file_bytes bigint, start bigint, end bigint, task_no int"
)
_IGNORE_MISSING_SETTING = "spark.sql.files.ignoreMissingFiles"


class FileArrivalWatcher:
    """Watches the folder `path` (no glob expansion) and writes manifests to `manifests_path`.

    Batches are limited to `bytes_per_batch`, except for a single compressed file. Files and folders
    whose names fully match the regular expression `unfinished` are skipped until they are renamed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        manifests_path: str,
        bytes_per_batch: int | None = None,
        unfinished: str = IN_PROGRESS_NAME_PATTERN,
    ) -> None:
        if bytes_per_batch is not None and bytes_per_batch < 1:
            raise ValueError("bytes_per_batch must be positive")
        self._spark = spark
        self._uri = text_source.resolve_tree_uri(spark, path)
        self._notices = HadoopPath(spark, manifests_path)
        self._bytes_per_batch = bytes_per_batch
        self._unfinished = re.compile(unfinished)
        self._sizes = text_source.split_options(spark)
        self._last_listed: set[str] = set()

    def look(self) -> int:
        """Scan for new files, atomically write their manifests and return the new file count."""
        listed_files = [
            file
            for file in FileTree(self._uri).files(self._unfinished)
            if file.file_bytes
        ]
        candidate_files = [
            file for file in listed_files if file.file_path not in self._last_listed
        ]
        if new_files := self._unannounced(candidate_files):
            self._announce(new_files)
        self._last_listed = {file.file_path for file in listed_files}
        return len(new_files)

    def lines(self) -> DataFrame:
        """Return a stream of `line_text` rows from the files discovered by each call to `look`.

        A batch fails if a file in its manifest is missing, or was split into ranges and has since
        changed size. With `spark.sql.files.ignoreMissingFiles`, those ranges are skipped instead.
        """
        ignore_missing = self._spark.conf.get(_IGNORE_MISSING_SETTING).lower() == "true"
        uri = self._uri

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = FileTree(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                try:
                    byte_range = _resolve_byte_range(tree, **entry)
                except (FileNotFoundError, FileChangedError) as error:
                    if not ignore_missing:
                        raise
                    log.warning("skipping from byte %d: %s", entry["start"], error)
                    continue
                for line_texts, _ in tree.lines(*byte_range):
                    yield pa.record_batch({"line_text": line_texts})

        self._notices.make_folder()
        reader = self._spark.readStream.schema(_MANIFEST_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        manifest_df = reader.parquet(self._notices.path, recursiveFileLookup=True)
        n_full_ranges = (self._bytes_per_batch or 0) // self._sizes["max_range_bytes"]
        partitioned_df = manifest_df.repartitionById(
            max(self._sizes["min_tasks"], n_full_ranges), "task_no"
        )
        return partitioned_df.drop("task_no").mapInArrow(
            read_ranges, "line_text string"
        )

    def _unannounced(self, files: list[TextFile]) -> list[TextFile]:
        if not files or not self._notices.exists():
            return files
        reader = self._spark.read.schema("file_path string")
        manifest_df = reader.parquet(self._notices.path, recursiveFileLookup=True)
        files_df = _create_dataframe(self._spark, files, _FILE_SCHEMA)
        new_files_df = files_df.join(manifest_df, "file_path", "left_anti")
        return sorted(map(TextFile._make, new_files_df.collect()))

    def _announce(self, files: Sequence[TextFile]) -> None:
        max_batch_bytes = self._bytes_per_batch or math.inf
        open_cost = self._sizes["open_cost_bytes"]
        batch_bytes = min(max_batch_bytes, sum(file.file_bytes for file in files))
        split_bytes = min(
            max_batch_bytes, text_source.target_split_bytes(batch_bytes, self._sizes)
        )
        ranges = FileTree(self._uri).ranges(files, split_bytes)
        rows = []
        for batch_no, batch in enumerate(
            text_source.pack_ranges(ranges, max_batch_bytes)
        ):
            batch_cost = sum(byte_range.n_bytes + open_cost for byte_range in batch)
            tasks = text_source.pack_ranges(
                batch,
                text_source.target_split_bytes(batch_cost, self._sizes),
                open_cost,
            )
            for task_no, task in enumerate(tasks):
                rows += [
                    (*file[:2], start, end, task_no, batch_no)
                    for file, start, end in task
                ]

        manifest_df = _create_dataframe(
            self._spark, rows, f"{_MANIFEST_SCHEMA}, batch_no int"
        )
        # The leading underscore hides incomplete manifests from the stream and from later scans.
        staging_dir = ManagedDirectory(self._spark, self._notices.path, "_draft")
        manifest_df.repartition("batch_no").write.parquet(
            staging_dir.path, "append", "batch_no"
        )
        staging_dir.move_to(
            HadoopPath(self._spark, f"{self._notices.path}/look-{uuid4().hex}")
        )


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema.names), schema)


def _resolve_byte_range(
    tree: FileTree, file_path: str, file_bytes: int, start: int, end: int | None
) -> ByteRange:
    """Resolve a manifest entry against the current file. Only unsplit files may change size."""
    file = tree.look_up(file_path)
    if file.file_bytes != file_bytes and (start, end) != (0, None):
        raise FileChangedError(
            f"{file_path} has changed its size since it was announced"
        )
    return ByteRange(file, start, end)
