"""Element stream jobs: a map stage, an acknowledging sink and an unbounded counter."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.projection import map_values
from tallymill.sinks.journal import Journal
from tallymill.sinks.results import Sink, result_writer
from tallymill.sinks.tables import AppendOnlyTable
from tallymill.sources.sequences import counter_stream
from tallymill.streaming.base import MicroBatchJob, StreamJob, never


class Incrementer(StreamJob):
    """Adds one to each integer element and writes the result to a sink."""

    SCHEMA = "seq bigint, stream_name string, mapped_value bigint"

    def __init__(self, spark: SparkSession, path: str, sink: Sink = "parquet") -> None:
        super().__init__(spark, path)
        self._sink = sink
        self._output = f"{path}/elements"

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        elements = stream.where(F.isnotnull("int_value"))
        mapped = map_values(
            elements, mapped_value=F.col("int_value").cast("bigint") + 1
        )
        output = mapped.select("seq", "stream_name", "mapped_value")
        self._start(
            result_writer(output, self._sink, self._output), every
        ).awaitTermination()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._output)


class AcknowledgedSink(MicroBatchJob):
    """Writes each batch and then acknowledges it. Readers see only acknowledged batches.

    `confirm(batch_id, folder)` is called between the two steps, for example to send the batch to
    a downstream system. If it or any other step fails, the next run redelivers the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        confirm: Callable[[int, str], None] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.table = AppendOnlyTable(spark, f"{path}/batches", schema)
        self._confirm = confirm
        self._events = Journal(spark, f"{path}/events")

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        until: Callable[[], bool] = never,
    ) -> None:
        if not len(self._events):
            self._events.append(event="initialized")
        try:
            super().run(stream, every, until)
        except Exception as error:
            self._events.append(event="failed", cause=str(error))
            raise

    def complete(self) -> None:
        """Mark the stream as completed. Only the producer knows when the stream has ended."""
        self._events.append(event="completed")

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged_dir = self.table.stage(batch)
        if self._confirm is not None:
            self._confirm(batch_id, f"{self.table.path}/{staged_dir}")
        self.table.commit([staged_dir], batch_id=batch_id)
        self._events.append(event="acknowledged", batch_id=batch_id)

    def events(self) -> Iterator[dict]:
        """Iterate over events in order: 'initialized', 'acknowledged', 'failed' and 'completed'."""
        return iter(self._events)


class Counter(MicroBatchJob):
    """Stores elements of the unbounded stream 1, 2, 3, ... until a requested count is reached."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = AppendOnlyTable(spark, f"{path}/elements", "element bigint")

    def delivered(self) -> int:
        return self.table.journal.last().get("delivered", 0)

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id, delivered=self.delivered() + batch.count())

    def take(self, n: int, rows_per_batch: int) -> DataFrame:
        """Run the counter until it has delivered `n` elements, and return the first `n`."""
        if self.delivered() < n:
            stream = counter_stream(self.spark, rows_per_batch)
            self.run(stream, every="0 seconds", until=lambda: self.delivered() >= n)
        return self.read().where(F.col("element") <= n)
