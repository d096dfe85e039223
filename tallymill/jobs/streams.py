"""Streaming jobs that read Parquet files from input directories.

Each job processes the available data and returns its output. If `every` is set to a trigger
interval, such as '30 seconds', it keeps polling instead. Rerunning with the same `job_path` resumes
from the checkpoint. `bytes_per_batch` limits the micro-batch size when processing a backlog.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.paging import EmailLookup
from tallymill.sinks.results import Sink
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import read_table, stream_table
from tallymill.streaming.base import StreamJob
from tallymill.streaming.control import StreamingCounters
from tallymill.streaming.elements import AcknowledgedSink, Incrementer
from tallymill.streaming.paging import AlertSessionizer, Notifier, ServicePager
from tallymill.streaming.stores import (
    StreamingPlayerRegistry,
    StreamingInventory,
    StreamingGuitarStore,
    RequestFanout,
)
from tallymill.streaming.word_counts import (
    FileCompletionTracker,
    HourlyWords,
    WordTotal,
)

PlainJob = Literal[
    "word-total",
    "hourly-words",
    "file-completion",
    "request-fanout",
    "alert-bursts",
    "increment",
]
Store = Literal["registry", "stock", "guitar-store"]

# Map each job name to its class and input schema name. Stores also have a snapshot schema name.
_PLAIN_JOBS = {
    "word-total": (WordTotal, "line_tasks"),
    "hourly-words": (HourlyWords, "line_tasks"),
    "file-completion": (FileCompletionTracker, "line_tasks"),
    "request-fanout": (RequestFanout, "api_requests"),
    "alert-bursts": (AlertSessionizer, "pager_events"),
    "increment": (Incrementer, "stream_elements"),
}
_STORES = {
    "registry": (StreamingPlayerRegistry, "player_commands", "players"),
    "stock": (StreamingInventory, "guitar_commands", "guitars"),
    "guitar-store": (StreamingGuitarStore, "guitar_commands", "guitars"),
}


def follow(
    spark: SparkSession,
    job: PlainJob,
    input_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job that requires only an input stream."""
    job_class, kind = _PLAIN_JOBS[job]
    return _run(job_class(spark, job_path), input_path, kind, every, bytes_per_batch)


def run_store_stream(
    spark: SparkSession,
    store: Store,
    commands_path: str,
    stored_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
    batches_per_snapshot: int = 1,
) -> DataFrame:
    """Apply a stream of commands to a store, using its stored table as the initial state.

    A full snapshot is published to <job_path>/table every `batches_per_snapshot` batches.
    """
    job_class, kind, snapshot_kind = _STORES[store]
    job = job_class(spark, job_path, batches_per_snapshot)
    job.seed(read_table(spark, stored_path, snapshot_kind))
    return _run(job, commands_path, kind, every, bytes_per_batch)


def notify_engineers(
    spark: SparkSession,
    events_path: str,
    roster_path: str,
    contacts_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Write one notification per incoming alert, and log how many were undeliverable."""
    notifier = Notifier(spark, job_path)
    notifier.staff(
        read_table(spark, roster_path, "pager_roster"),
        read_table(spark, contacts_path, "pager_contacts"),
    )
    notifications = _run(notifier, events_path, "pager_events", every, bytes_per_batch)
    notifier.report_failures()
    return notifications


def notify_via_lookup(
    spark: SparkSession,
    lookup: EmailLookup,
    events_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Write one notification per incoming alert, using `lookup` to resolve the email address."""
    pager = ServicePager(spark, job_path, lookup)
    return _run(pager, events_path, "pager_events", every, bytes_per_batch)


def increment_elements(
    spark: SparkSession,
    sink: Sink,
    input_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> None:
    """Add one to each incoming integer element, and store, print or discard the result."""
    elements = stream_table(spark, input_path, "stream_elements", bytes_per_batch)
    Incrementer(spark, job_path, sink).run(elements, every)


def control_counts(
    spark: SparkSession,
    inbox_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Update counters from a stream of lines and commands, and respond to each offset request.

    When the run ends, the totals of all started counters are published to <job_path>/result.
    """
    counters = StreamingCounters(spark, job_path)
    responses = _run(counters, inbox_path, "count_inbox", every, bytes_per_batch)
    counters.publish_totals()
    return responses


def publish_counter_totals(spark: SparkSession, job_path: str) -> DataFrame:
    """Publish the current `control_counts` totals, even while that job is running elsewhere."""
    return StreamingCounters(spark, job_path).publish_totals()


def deliver_elements(
    spark: SparkSession,
    input_path: str,
    job_path: str,
    every: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Deliver incoming elements to a sink that acknowledges each batch."""
    sink = AcknowledgedSink(spark, job_path, SCHEMAS["stream_elements"])
    delivered = _run(sink, input_path, "stream_elements", every, bytes_per_batch)
    sink.complete()
    return delivered


def _run(
    job: StreamJob, path: str, kind: str, every: str | None, bytes_per_batch: int | None
) -> DataFrame:
    job.run(stream_table(job.spark, path, kind, bytes_per_batch), every)
    return job.read()
