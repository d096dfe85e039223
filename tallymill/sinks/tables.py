"""Output tables with staged writes and atomic commits.

Every write goes to a new subfolder and is then committed with a single journal record. A failed
run therefore leaves the previous version readable, and a job can read the table it is overwriting.
Data from earlier runs is never deleted. It is retired and left for a retention job to expire.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.filesystem import HadoopPath, ManagedDirectory
from tallymill.sinks.journal import Journal
from tallymill.sources.sequences import empty_source

log = logging.getLogger(__name__)

# Spark and other tools ignore names starting with '_' and treat key=value folders as partitions.
_MANAGED_DIR_PATTERN = re.compile(r"(?:_draft-|_retired-|version=v)[0-9a-f]{32}")
_VERSION_PREFIX = "version=v"


class VersionedTable:
    """A table whose current version consists of the subfolders listed in its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.journal = Journal(spark, f"{path}/_commits")

    def replace(
        self,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
        **metadata: object,
    ) -> str:
        """Overwrite the table with `rows` and return the path of the new version's subfolder.

        Only that subfolder remains visible, so any tool can read the table's path directly.
        """
        staging_dir = ManagedDirectory(self.spark, self.path, "_draft")
        try:
            rows.write.save(staging_dir.path, file_format, "append", list(partition_by))
        except BaseException:
            staging_dir.remove()
            raise
        version_name = f"{_VERSION_PREFIX}{uuid4().hex}"
        staging_dir.move_to(self._subfolder(version_name))
        self.commit([version_name], **metadata)
        for unused_name in self._unused_names():
            if unused_name.startswith(_VERSION_PREFIX):
                self._retire(unused_name)
        return f"{self.path}/{version_name}"

    def commit(self, names: Sequence[str], **metadata: object) -> None:
        """Atomically commit the written subfolders together with their metadata."""
        self.journal.append(names=list(names), **metadata)

    def names(self) -> list[str]:
        return self.journal.last().get("names", [])

    def folders(self) -> list[str]:
        """Return the current version's data paths, for use by any file-based reader."""
        return [f"{self.path}/{name}" for name in self.names()]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted subfolders, safe to expire while no job is running."""
        return [f"{self.path}/{name}" for name in self._unused_names()]

    def _unused_names(self) -> list[str]:
        managed_names = filter(
            _MANAGED_DIR_PATTERN.fullmatch, HadoopPath(self.spark, self.path).names()
        )
        return sorted(set(managed_names) - set(self.names()))

    def _retire(self, name: str) -> None:
        self._subfolder(name).move_to(self._subfolder(f"_retired-{uuid4().hex}"))

    def _subfolder(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: object
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the stored data.

    `metadata` is committed with the data as part of the same journal record.
    """
    table = VersionedTable(rows.sparkSession, path)
    version_path = table.replace(
        rows, "parquet", partition_by, schema=rows.schema.jsonValue(), **metadata
    )
    log.info("published %s", version_path)
    return _read(rows.sparkSession, [version_path], rows.schema)


def publish_if_absent(
    spark: SparkSession,
    path: str,
    build_fn: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at `path`, building and publishing it if it has no committed version."""
    if VersionedTable(spark, path).names():
        return read_published(spark, path)
    return publish(build_fn(), path, partition_by)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at `path`."""
    commit = VersionedTable(spark, path).journal.last()
    if "schema" not in commit:
        raise FileNotFoundError(f"no table has been published at {path}")
    folders = [f"{path}/{name}" for name in commit["names"]]
    return _read(spark, folders, StructType.fromJson(commit["schema"]))


def _read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders).select(schema.names)


class BatchTable(VersionedTable, ABC):
    """A table that is written in batches and tracks the last committed batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def holds(self, batch_id: int) -> bool:
        return batch_id <= self.journal.last().get("batch_id", -1)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits don't affect the returned DataFrame."""


class AppendOnlyTable(BatchTable):
    """A table with idempotent batch appends: redelivered batches are ignored.

    Each batch's subfolder is named after its commit number, so readers need only the journal's
    length, regardless of how many batches have been committed.
    """

    def names(self) -> list[str]:
        return [f"commit_no={commit_no}" for commit_no in range(len(self.journal))]

    def read(self) -> DataFrame:
        n_commits = len(self.journal)
        if not n_commits:
            return empty_source(self.spark, self.schema)
        all_batches_df = self.spark.read.schema(
            f"{self.schema}, commit_no bigint"
        ).parquet(self.path)
        return all_batches_df.where(F.col("commit_no") < n_commits).drop("commit_no")

    def stage(self, rows: DataFrame) -> str:
        """Stage the next batch and return its subfolder name. `read` ignores it until committed."""
        name = f"commit_no={len(self.journal)}"
        if self._subfolder(name).exists():
            self._retire(name)
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def append(self, rows: DataFrame, batch_id: int, **metadata: object) -> None:
        if not self.holds(batch_id):
            self.commit([self.stage(rows)], batch_id=batch_id, **metadata)
