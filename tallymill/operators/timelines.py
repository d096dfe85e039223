"""History and point-in-time queries on a keyed table, computed from its timeline.

A timeline is a change log with one row per key and event `seq`, holding the key's record `before`
and `after` the event. Both are structs, and are null when the key does not exist. A row with a
null `seq` represents an initial record that existed before the log began.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.running import (
    Lead,
    LastNonNull,
    GroupAggregate,
    RunningSum,
    SuffixMin,
    add_window_measures,
)
from tallymill.operators.slicing import Slices
from tallymill.workspace import materialize, materialize_with_metrics

# Returns, for each listing type, the name of the listing that contains a record. The name is null
# if no listing contains it, which is always the case for a null record.
ListingRule = Callable[[Column], list[Column]]


def build_version_history(timeline: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history, with one row per interval in which a record was unchanged.

    `version_no` numbers each key's versions from 1. `from_seq` is null for an initial record, and
    `to_seq` is null for the current version.
    """
    versions = _build_versions(timeline, key)
    return versions.select(key, "version_no", "after.*", "from_seq", "to_seq")


def build_listing_membership(
    timeline: DataFrame, key: str, listing_rule: ListingRule
) -> DataFrame:
    """Return one row per record version and `listing` that contains it.

    Versions are as in `build_version_history`, without `version_no`. The rows whose interval
    covers a `seq` are what a request for their listing would return at that point.
    """
    listings = F.array_compact(F.array(*listing_rule(F.col("after"))))
    return _build_versions(timeline, key).select(
        F.explode(listings).alias("listing"), key, "after.*", "from_seq", "to_seq"
    )


def add_listing_sizes(
    timeline: DataFrame, requests: DataFrame, listing_rule: ListingRule
) -> DataFrame:
    """Add `n_records`, the size of each request's `listing` as of its `seq`.

    A listing's size is the running total of additions and removals, which avoids joining requests
    to records.
    """
    delta = (
        F.isnotnull("after").cast("int") - F.isnotnull("before").cast("int")
    ).alias("step")
    deltas = (
        listing_changes(timeline, listing_rule)
        .select("listing", "seq", delta)
        .where("step != 0")
    )
    log = materialize(
        deltas.unionByName(requests, allowMissingColumns=True), "listing-steps"
    )

    events = log.where(F.isnotnull("seq"))
    initial_sizes = (
        log.where(F.isnull("seq")).groupBy("listing").agg(F.sum("step").alias("step"))
    )
    sizes = add_window_measures(
        events.unionByName(initial_sizes, allowMissingColumns=True),
        Slices.sample(events, "seq", key="listing"),
        n_records=RunningSum(F.col("step")),
    )
    return sizes.where(F.isnull("step")).select(*requests.columns, "n_records")


def listing_changes(timeline: DataFrame, listing_rule: ListingRule) -> DataFrame:
    """Expand each timeline change into one row per affected `listing`.

    `before` is null if the record enters the listing, and `after` is null if it leaves.
    """

    def build_change(listing: Column, was_member: Column, is_member: Column) -> Column:
        before = F.when(was_member, F.col("before"))
        after = F.when(is_member, F.col("after"))
        return F.struct(
            listing.alias("listing"), before.alias("before"), after.alias("after")
        )

    change_structs = []
    for old, new in zip(listing_rule(F.col("before")), listing_rule(F.col("after"))):
        same_listing = old.eqNullSafe(new)
        change_structs += [
            build_change(new, same_listing, F.lit(True)),
            build_change(F.when(~same_listing, old), F.lit(True), same_listing),
        ]
    other_columns = [
        name for name in timeline.columns if name not in ("before", "after")
    ]
    changes = _filter_changed_rows(timeline).select(
        *other_columns, F.inline(F.array(*change_structs))
    )
    return changes.where(F.isnotnull("listing"))


def build_listing_replies(
    changes: DataFrame, key: str, requests: DataFrame
) -> DataFrame:
    """Build run-length encoded replies to `requests` (listing, seq) from `listing_changes`.

    Returns one row per `listing`, `key` and maximal run of the listing's requests that return the
    same `record`. A run covers `n_requests` requests, from `first_seq` to `last_seq`. A request's
    reply is the rows whose run covers its `seq`. The output never has more rows than `changes`.
    """
    net_changes, n_rows = materialize_with_metrics(
        _compute_net_changes(changes, key, requests), "net-changes"
    )
    slices = Slices.sample(net_changes, "listing", "n_earlier", key=key, n_rows=n_rows)
    with_next_change = add_window_measures(
        net_changes, slices, end=Lead(F.struct("listing", "n_earlier", "previous_seq"))
    )
    run_end = F.when(F.col("end.listing") == F.col("listing"), F.col("end"))
    runs = with_next_change.where(F.isnotnull("record")).withColumn("end", run_end)
    return runs.select(
        "listing",
        key,
        "first_seq",
        F.coalesce("end.previous_seq", "final").alias("last_seq"),
        (F.coalesce("end.n_earlier", "n_all") - F.col("n_earlier")).alias("n_requests"),
        "record",
    )


def _compute_net_changes(
    changes: DataFrame, key: str, requests: DataFrame
) -> DataFrame:
    """Compute each key's net change between consecutive requests for a listing, dropping no-ops."""
    request_rows = requests.select("listing", "seq", F.col("seq").alias("asked_at"))
    change_rows = changes.select("listing", key, "seq", "before", "after")
    log, n_rows = materialize_with_metrics(
        change_rows.unionByName(request_rows, True), "listing-log"
    )
    request_seq = F.col("asked_at")
    sort_key = F.struct("seq")
    request_flag = request_seq.isNotNull().cast("int")
    annotated_log = add_window_measures(
        log,
        Slices.sample(log, "seq", key, key="listing", n_rows=n_rows),
        n_earlier=RunningSum(request_flag),
        previous_seq=LastNonNull(request_seq),
        n_all=GroupAggregate(F.sum, request_flag),
        final=GroupAggregate(F.max, request_seq),
        first_seq=SuffixMin(request_seq, "seq"),
    )
    return (
        annotated_log.where(request_seq.isNull() & F.isnotnull("first_seq"))
        .groupBy(
            "listing", key, "n_earlier", "previous_seq", "n_all", "final", "first_seq"
        )
        .agg(
            F.min_by("before", sort_key).alias("old"),
            F.max_by("after", sort_key).alias("record"),
        )
        .where(~F.col("old").eqNullSafe(F.col("record")))
        .drop("old")
    )


def _build_versions(timeline: DataFrame, key: str) -> DataFrame:
    changes, n_rows = materialize_with_metrics(
        _filter_changed_rows(timeline).select(key, "seq", "after"), "changes"
    )
    is_present = F.col("after").isNotNull()
    versions = add_window_measures(
        changes,
        Slices.sample(changes, "seq", key=key, n_rows=n_rows),
        version_no=RunningSum(is_present.cast("int")),
        to_seq=Lead(F.col("seq")),
    )
    return versions.where(is_present).withColumnRenamed("seq", "from_seq")


def _filter_changed_rows(timeline: DataFrame) -> DataFrame:
    return timeline.where(~F.col("before").eqNullSafe(F.col("after")))
