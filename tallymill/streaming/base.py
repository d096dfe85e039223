"""Base classes for streaming jobs, providing a state directory and a common run/stop lifecycle."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.filesystem import HadoopPath
from tallymill.sinks.tables import BatchTable
from tallymill.sources.sequences import empty_source
from tallymill.workspace import scratch_scope

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# These jobs accept arbitrarily late data, so state grows with the input and can't stay on the heap.
# Tracking the exact number of state rows only serves metrics and takes a third of the runtime.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition before the shuffle to avoid skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The local file system already keeps checksums, and the default checkpoint file manager spawns
# several processes for each local file it writes.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so only one thread may start a query at a time.
_query_start_lock = threading.Lock()

_POLL_SECONDS = 0.05
_IDLE_CHECK_SECONDS = 2.0


def never() -> bool:
    return False


class StreamJob(ABC):
    """A job that stores its checkpoint and output under `path` and resumes when rerun."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Process available input and return, or keep polling at interval `every` ('30 seconds')."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the committed output. Safe to call from any session while the job is running."""

    def catch_up(self, deliveries: Iterable[DataFrame]) -> DataFrame:
        """Run once after each delivery (see `sources.feeds`), and return the output."""
        for stream in deliveries:
            self.run(stream)
        return self.read()

    def last_batch(self) -> int:
        """Return the ID of the last batch committed by Spark, or -1 if there is none."""
        commits_dir = HadoopPath(self.spark, f"{self.path}/checkpoint/commits")
        file_names = commits_dir.names() if commits_dir.exists() else []
        return max((int(name) for name in file_names if name.isdigit()), default=-1)

    def _read_state(
        self, schema: str, value_column: str = "value", batch_id: int | None = None
    ) -> DataFrame:
        """Read the last stateful operator's state at `batch_id` (default: last committed batch)."""
        empty_df = empty_source(self.spark, schema)
        batch_id = self.last_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return empty_df
        state = self.spark.read.load(
            f"{self.path}/checkpoint", "statestore", batchId=batch_id
        )
        # Spark names value fields after their aggregates, so the names may not be unique.
        renamed_value = F.col(value_column).cast(
            empty_df.schema[len(state.schema["key"].dataType) :]
        )
        state = state.select("key", renamed_value.alias("value"))
        return state.select("key.*", "value.*").toDF(*empty_df.columns)

    def _follow(
        self,
        writer: DataStreamWriter,
        every: str | None,
        on_poll: Callable[[], object] = never,
    ) -> None:
        """Run a query until it terminates, calling `on_poll` periodically and once afterwards."""
        query = self._start(writer, every)
        try:
            while not query.awaitTermination(_IDLE_CHECK_SECONDS):
                on_poll()
        finally:
            query.stop()
        on_poll()

    def _start(self, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
        checkpoint = HadoopPath(self.spark, f"{self.path}/checkpoint")
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        settings = dict(STATE_SETTINGS)
        if checkpoint.is_local():
            # Spark's default of 200 state store partitions is far too many for one machine.
            n_cores = str(self.spark.sparkContext.defaultParallelism)
            settings |= LOCAL_CHECKPOINT_SETTINGS | {
                "spark.sql.shuffle.partitions": n_cores
            }
        with _query_start_lock, _apply_default_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )


class MicroBatchJob(StreamJob):
    """A job that commits each micro-batch to its `table` exactly once."""

    table: BatchTable

    @abstractmethod
    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, committing to `table` as the last step."""

    def read(self) -> DataFrame:
        return self.table.read()

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        until: Callable[[], bool] = never,
        poll: Callable[[], object] = never,
    ) -> None:
        """Run like `StreamJob.run`, but stop at a batch boundary as soon as `until()` is true.

        If `every` is set, `poll` is also called at that interval so it can add data to the stream.
        """
        stopper = _BatchBoundaryStopper()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not self.table.holds(batch_id):
                with scratch_scope():
                    self.commit_batch(batch, batch_id)
            if until():
                stopper.hold()

        on_poll = (
            never
            if every is None
            else _throttle(poll, _parse_interval_seconds(self.spark, every))
        )
        stopper.supervise(
            self._start(stream.writeStream.foreachBatch(process_batch), every),
            until,
            on_poll,
        )


def _parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    trigger = getattr(spark._jvm, "org.apache.spark.sql.streaming.Trigger")
    return trigger.ProcessingTime(interval).intervalMs() / 1_000


def _throttle(action: Callable[[], object], seconds: float) -> Callable[[], None]:
    """Wrap `action` so that it runs only if `seconds` have elapsed since it last finished."""
    next_run_at = time.monotonic() + seconds

    def run_if_due() -> None:
        nonlocal next_run_at
        if time.monotonic() >= next_run_at:
            action()
            next_run_at = time.monotonic() + seconds

    return run_if_due


class _BatchBoundaryStopper:
    """Stops a query from the calling thread while the query is blocked at a batch boundary."""

    def __init__(self) -> None:
        self._query: StreamingQuery | None = None
        self._is_held = threading.Event()

    def hold(self) -> None:
        self._is_held.set()
        while self._query is None or self._query.isActive:
            time.sleep(_POLL_SECONDS)

    def supervise(
        self,
        query: StreamingQuery,
        until: Callable[[], bool],
        on_poll: Callable[[], object],
    ) -> None:
        self._query = query
        next_idle_check = time.monotonic() + _IDLE_CHECK_SECONDS
        try:
            while not self._is_held.is_set() and not query.awaitTermination(
                _POLL_SECONDS
            ):
                on_poll()
                if time.monotonic() > next_idle_check:
                    next_idle_check = time.monotonic() + _IDLE_CHECK_SECONDS
                    if not query.status["isDataAvailable"] and until():
                        return
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
