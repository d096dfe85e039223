"""Tables backed by the state of a single streaming aggregation.

Spark commits the state together with the source offsets, so results are exactly-once across
restarts. Other tools can read the table as plain Parquet at <path>/table.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sinks.results import result_writer
from tallymill.sinks.tables import VersionedTable, publish, read_published
from tallymill.sources.sequences import empty_source
from tallymill.streaming.base import StreamJob


class StreamingSummary(StreamJob):
    """An aggregate table much smaller than its input, republished in full on every batch."""

    SCHEMA: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table_path = f"{path}/table"

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation. Its columns must match SCHEMA."""

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            publish(batch_df, self.table_path, batch_id=batch_id)

        writer = self.aggregate(stream).writeStream.outputMode("complete")
        self._follow(writer.foreachBatch(publish_snapshot), every)

    def read(self) -> DataFrame:
        try:
            return read_published(self.spark, self.table_path)
        except FileNotFoundError:
            return empty_source(self.spark, self.SCHEMA)


class StreamingTable(StreamJob):
    """A keyed table of any size, where each batch writes only the changed keys.

    `read` reflects each batch as soon as it is committed. The Parquet snapshot is refreshed every
    `batches_per_snapshot` batches, without blocking the stream, and again at the end of a run.
    """

    STATE: ClassVar[str]

    def __init__(
        self, spark: SparkSession, path: str, batches_per_snapshot: int = 1
    ) -> None:
        if batches_per_snapshot < 1:
            raise ValueError("batches_per_snapshot must be positive")
        super().__init__(spark, path)
        self._snapshots = VersionedTable(spark, f"{path}/table")
        self._batches_per_snapshot = batches_per_snapshot

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation: STATE's keys, then its sums, counts and maxima."""

    @abstractmethod
    def present(self, state_df: DataFrame) -> DataFrame:
        """Convert STATE rows to the rows exposed to readers."""

    def write_changes(self, changes_df: DataFrame) -> DataStreamWriter:
        """Return a writer that sends changed STATE rows to an extra sink (no-op by default)."""
        return result_writer(changes_df, "noop")

    def between_batches(self) -> None:
        """Publish a snapshot if one is due. Called periodically during a run and at its end."""
        if self._batches_since_snapshot() >= self._batches_per_snapshot:
            self.snapshot()

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        writer = self.write_changes(self.aggregate(stream)).outputMode("update")
        self._follow(writer, every, self.between_batches)
        self.snapshot()

    def read(self) -> DataFrame:
        if self._snapshots.names() and not self._batches_since_snapshot():
            return read_published(self.spark, self._snapshots.path)
        return self.present(self._read_state(self.STATE))

    def snapshot(self) -> None:
        """Publish the table as of the last committed batch, unless already published."""
        if self._batches_since_snapshot():
            batch_id = self.last_batch()
            snapshot_df = self.present(self._read_state(self.STATE, batch_id=batch_id))
            publish(snapshot_df, self._snapshots.path, batch_id=batch_id)

    def _batches_since_snapshot(self) -> int:
        return self.last_batch() - self._snapshots.journal.last().get("batch_id", -1)
