"""Assign alerts to on-call engineers and format the page messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import seeded_randint, format_timestamp_ntz
from tallymill.operators.concurrent import map_concurrent, repartition_for_calls
from tallymill.operators.joins import TableSize, enrich, measure_table
from tallymill.operators.projection import format_messages
from tallymill.operators.running import assign_ids
from tallymill.operators.slicing import Slices

DEFAULT_SEED = 42
BURST_GAP = timedelta(minutes=5)

# Message formats for a page and for the notice confirming that it was sent.
PAGE_TEMPLATE = (
    "email:{email} event: PagerEvent({application},{description},{raised_at})"
)
NOTICE_PREFIX = "notification sent to "

# A service that takes a dict of an alert's columns and returns an email address or None.
EmailLookup = Callable[[dict], str | None]


def join_roster_contacts(
    roster: DataFrame, contacts: DataFrame, strict: bool = False
) -> DataFrame:
    """Add each engineer's `email`. A missing contact yields null, or an error if `strict`."""
    return enrich(roster, contacts, "engineer", strict).select(
        "slot", "engineer", "email"
    )


def assign_roster(
    events: DataFrame, roster: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Join each event to one roster row, chosen uniformly based on `event_id` and `seed`.

    The row is chosen by its index in `slot` order, and an empty roster yields nulls. `events` may
    be a streaming DataFrame. A roster too large to broadcast has enough join keys to avoid skew.
    """
    size = measure_table(roster)
    return assign_indexed_roster(events, index_roster(roster, size.n_rows), size, seed)


def index_roster(roster: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add `_place`, each roster row's 0-based index in `slot` order."""
    return assign_ids(roster, Slices.sample(roster, "slot", n_rows=n_rows), "_place")


def assign_indexed_roster(
    events: DataFrame, roster: DataFrame, size: TableSize, seed: int
) -> DataFrame:
    """Assign events as `assign_roster` does, using an already indexed roster of known size."""
    if size.fits_broadcast:
        roster = F.broadcast(roster)
    roster_index = seeded_randint(F.col("event_id"), max(size.n_rows, 1), seed)
    return (
        events.withColumn("_place", roster_index)
        .join(roster, "_place", "left")
        .drop("_place")
    )


def with_page_text(assignments: DataFrame) -> DataFrame:
    """Add `page_text`, the alert message sent to the engineer."""
    raised_at = format_timestamp_ntz(F.col("raised_at"))
    return format_messages(assignments, "page_text", PAGE_TEMPLATE, raised_at=raised_at)


def with_notice(assignments: DataFrame) -> DataFrame:
    """Add `message`, the notice that the page was sent. It is null if `email` is null."""
    return assignments.withColumn("message", F.concat(F.lit(NOTICE_PREFIX), "email"))


def aggregate_daily_load(assignments: DataFrame) -> DataFrame:
    """Count pages and distinct applications per engineer and day, with a `has_contact` flag."""
    page_date = F.col("raised_at").cast("date").alias("page_date")
    return (
        assignments.where(F.isnotnull("engineer"))
        .groupBy("engineer", page_date)
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("application").alias("n_applications"),
            F.bool_or(F.isnotnull("email")).alias("has_contact"),
        )
    )


def number_alerts(
    events: DataFrame, n_rows: int, output_column: str, start: int = 0
) -> DataFrame:
    """Deduplicate alerts and number them by `event_id`. `n_rows` is the approximate input size."""
    slices = Slices.sample(events, "event_id", n_rows=n_rows)
    return assign_ids(slices.distinct(events), slices, output_column, start)


def lookup_emails(
    alerts: DataFrame, n_alerts: int, lookup: EmailLookup, input_columns: Sequence[str]
) -> DataFrame:
    """Set `email` by calling `lookup` on each alert's `input_columns`, in parallel across tasks."""
    repartitioned = repartition_for_calls(alerts, "event_id", n_alerts)
    return map_concurrent(repartitioned, lookup, F.struct(*input_columns), "email")


def sessionize_bursts(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each application's events that are at most `gap` apart, in batch or streaming."""
    session = F.session_window("raised_at", f"{gap.total_seconds()} seconds")
    return (
        events.groupBy("application", session)
        .agg(
            F.min("raised_at").alias("first_at"),
            F.max("raised_at").alias("last_at"),
            F.count("*").alias("n_events"),
        )
        .drop("session_window")
    )
