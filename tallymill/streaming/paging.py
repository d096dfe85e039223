"""Streaming alert jobs. Alerts are deduplicated no matter how late they are redelivered."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import paging
from tallymill.operators.joins import TableSize, enrich, measure_table
from tallymill.sinks.results import result_writer
from tallymill.sinks.tables import AppendOnlyTable, publish, read_published
from tallymill.sources.schemas import SCHEMAS
from tallymill.streaming.base import MicroBatchJob, StreamJob
from tallymill.streaming.live_tables import StreamingSummary
from tallymill.streaming.redelivery import deduplicate_stream
from tallymill.workspace import materialize

log = logging.getLogger(__name__)


class Notifier(StreamJob):
    """Assigns each alert to one engineer and appends a notification record. No email is sent.

    Notifications are written to the 'status=sent' partition, or to 'status=failed' if the engineer
    has no email address.
    """

    SCHEMA = f"{SCHEMAS['pager_events']}, engineer string, email string, message string, status string"

    def __init__(
        self, spark: SparkSession, path: str, seed: int = paging.DEFAULT_SEED
    ) -> None:
        super().__init__(spark, path)
        self._seed = seed
        self._roster = f"{path}/roster"
        self._output = f"{path}/notifications"
        self._on_call: tuple[DataFrame, TableSize] | None = None

    def staff(self, roster_df: DataFrame, contacts_df: DataFrame) -> None:
        """Set the on-call roster and contact details. Must be called before `run`.

        The first roster is persisted so that assignments are deterministic across restarts; a
        different one is ignored with a warning. Email addresses always come from `contacts_df`.
        """
        try:
            indexed_roster_df = read_published(self.spark, self._roster)
        except FileNotFoundError:
            indexed_roster_df = publish(paging.index_roster(roster_df), self._roster)
        else:
            stored_df = indexed_roster_df.select(roster_df.columns)
            if (
                not stored_df.exceptAll(roster_df)
                .union(roster_df.exceptAll(stored_df))
                .isEmpty()
            ):
                log.warning(
                    "the roster has changed, but %s keeps its first one", self.path
                )
        on_call_df = materialize(
            enrich(indexed_roster_df, contacts_df, "engineer"), "on-call"
        )
        self._on_call = on_call_df, measure_table(on_call_df)

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        if self._on_call is None:
            raise RuntimeError("call staff() before run()")
        alerts_df = deduplicate_stream(stream, "event_id")
        assigned_df = paging.assign_indexed_roster(
            alerts_df, *self._on_call, self._seed
        )
        status = F.when(F.isnotnull("email"), "sent").otherwise("failed")
        notifications_df = (
            paging.with_notice(assigned_df).drop("slot").withColumn("status", status)
        )
        writer = result_writer(notifications_df, "parquet", self._output).partitionBy(
            "status"
        )
        self._start(writer, every).awaitTermination()

    def read(self) -> DataFrame:
        return self._notifications().drop("status")

    def failures(self) -> DataFrame:
        """Return the alerts whose notification failed for lack of an email address."""
        return self._notifications().where(F.col("status") == "failed").drop("status")

    def report_failures(self) -> None:
        n_failed = self.failures().count()
        if n_failed:
            log.warning(
                "%d alerts reached nobody; see %s/status=failed", n_failed, self._output
            )

    def _notifications(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._output)


class ServicePager(MicroBatchJob):
    """Resolves each alert's recipient with the supplied `lookup` and appends a notification.

    Batches must cover ascending ranges of `event_id`, and notifications are numbered in that order
    across batches. An alert from an earlier range is treated as a redelivery and skipped with a
    warning. If a lookup fails or times out, the run fails without publishing the batch, and the
    next run retries it. No email is sent.
    """

    SCHEMA = "event_id bigint, notification_no bigint, email string, message string"

    def __init__(
        self, spark: SparkSession, path: str, lookup: paging.EmailLookup
    ) -> None:
        super().__init__(spark, path)
        self.table = AppendOnlyTable(spark, f"{path}/notifications", self.SCHEMA)
        self._lookup = lookup

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_commit = self.table.journal.last()
        n_sent = last_commit.get("n_sent", 0)
        last_id = last_commit.get("last_id")
        is_new = F.lit(True) if last_id is None else F.col("event_id") > last_id
        n_new, n_skipped, last_id = batch_df.agg(
            F.count_distinct(F.when(is_new, F.col("event_id"))),
            F.count_if(~is_new),
            F.greatest(F.max("event_id"), F.lit(last_id)),
        ).first()
        if n_skipped:
            log.warning(
                "batch %d: skipped %d alerts from past ranges", batch_id, n_skipped
            )
        alerts_df = paging.number_alerts(
            batch_df.where(is_new), n_new, "notification_no", n_sent
        )
        enriched_df = paging.lookup_emails(
            alerts_df, n_new, self._lookup, batch_df.columns
        )
        notifications_df = paging.with_notice(
            enriched_df.select("event_id", "notification_no", "email")
        )
        self.table.append(
            notifications_df, batch_id, n_sent=n_sent + n_new, last_id=last_id
        )


class AlertSessionizer(StreamingSummary):
    """Sessionizes each application's alerts into bursts separated by inactivity longer than `gap`.

    Sessions are never evicted from state, so a late alert can extend an old one or merge two.
    """

    SCHEMA = "application string, first_at timestamp_ntz, last_at timestamp_ntz, n_events bigint"

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = paging.BURST_GAP
    ) -> None:
        super().__init__(spark, path)
        self._gap = gap

    def aggregate(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(F.isnotnull("raised_at"))
        alerts_df = deduplicate_stream(
            valid_df.select("event_id", "application", "raised_at"), "event_id"
        )
        return paging.sessionize_bursts(alerts_df, self._gap)
