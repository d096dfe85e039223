"""Tests for roster assignment, enrichment and concurrent lookups. Names and addresses are fake."""

import math
import threading
import time

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, SparkRuntimeException

from tallymill.operators import joins, paging
from tallymill.operators.concurrent import call_concurrently, map_concurrent
from tallymill.plans import paging as plans
from tests import awkward_data
from tests.helpers import assert_matches_sql, assert_rows_equal, create_df, to_tuples

ROSTER_QUERIES = {
    plans.pager_seeded_assignment: plans.ASSIGNMENT_SQL,
    plans.pager_application_pages: plans.PAGE_TEXTS_SQL,
    plans.pager_concurrent_lookup: plans.ADDRESS_REPLIES_SQL,
    plans.pager_engineer_load: plans.ENGINEER_LOAD_SQL,
    plans.pager_notifications: plans.NOTIFICATIONS_SQL,
}


def test_assignment_is_uniform_and_deterministic_per_seed(spark):
    roster_df = create_df(spark, "pager_roster", [(0, "a"), (1, "b"), (2, "c")])
    events_df = spark.range(9_000).toDF("event_id")
    assigned_df = paging.assign_roster(events_df, roster_df)
    for _, count in to_tuples(assigned_df.groupBy("engineer").count()):
        assert abs(count - 3_000) < 5 * math.sqrt(3_000)
    assert_rows_equal(
        paging.assign_roster(events_df.repartition(5), roster_df),
        to_tuples(assigned_df),
    )
    assert set(to_tuples(paging.assign_roster(events_df, roster_df, seed=7))) != set(
        to_tuples(assigned_df)
    )


@pytest.mark.parametrize("query", ROSTER_QUERIES)
def test_alerts_with_empty_roster(spark, tmp_path, query):
    data_dir = awkward_data.write_tables(
        tmp_path, awkward_data.generate_tables() | {"pager_roster": []}
    )
    assert_matches_sql(query(spark, data_dir), ROSTER_QUERIES[query], data_dir)


@pytest.mark.parametrize("query", ROSTER_QUERIES)
def test_roster_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, configure, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(query(spark, awkward_dir), ROSTER_QUERIES[query], awkward_dir)


@pytest.mark.parametrize("limit", [10, 10_000])
def test_enrichment_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    pages = list(enumerate(["ada", "ada", "ada", "bo", None] * 60))
    contacts_df = create_df(spark, "pager_contacts", [("ada", "ada@example.com")])
    enriched_df = joins.enrich(
        create_df(spark, "id bigint, engineer string", pages), contacts_df, "engineer"
    )
    assert_rows_equal(
        enriched_df,
        [(name, n, {"ada": "ada@example.com"}.get(name)) for n, name in pages],
    )


@pytest.mark.parametrize("limit", [10, 10_000])
def test_strict_mode_reports_engineer_with_missing_contact(
    spark, awkward_dir, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with pytest.raises(SparkRuntimeException, match="no entry for engineer 'bo'"):
        plans.pager_seeded_assignment(spark, awkward_dir, strict=True).count()


def test_strict_mode_passes_when_all_engineers_have_contacts(spark):
    roster_df = create_df(spark, "pager_roster", [(0, "a")])
    contacts_df = create_df(
        spark, "pager_contacts", [("a", "a@example.com"), ("b", "b@example.com")]
    )
    assert_rows_equal(
        paging.join_roster_contacts(roster_df, contacts_df, strict=True),
        [(0, "a", "a@example.com")],
    )


def test_concurrent_calls_respect_parallelism_and_preserve_order():
    lock = threading.Lock()
    barrier = threading.Barrier(4)
    in_flight = set()
    in_flight_counts = []

    def track_call(number):
        with lock:
            in_flight.add(number)
            in_flight_counts.append(len(in_flight))
        barrier.wait()
        time.sleep(0.002 * (3 - number % 4))
        with lock:
            in_flight.remove(number)
        return None if number == 5 else -number

    results = call_concurrently(track_call, range(40), parallelism=4, timeout=30)
    assert results == [None if number == 5 else -number for number in range(40)]
    assert max(in_flight_counts) == 4


def test_timeout_applies_per_call():
    assert (
        call_concurrently(time.sleep, [0.05] * 24, parallelism=1, timeout=1)
        == [None] * 24
    )


def test_hung_call_times_out_without_blocking():
    release_event = threading.Event()
    with pytest.raises(TimeoutError):
        call_concurrently(
            lambda number: number or release_event.wait(),
            range(9),
            parallelism=4,
            timeout=0.1,
        )
    release_event.set()


def test_result_after_deadline_raises_timeout():
    with pytest.raises(TimeoutError):
        call_concurrently(time.sleep, [0.101], parallelism=4, timeout=0.1)


def test_one_failed_call_fails_the_job(spark):
    result_df = map_concurrent(
        spark.range(9).coalesce(1), lambda n: 1 // n, "id", "answer", "bigint"
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        result_df.collect()


@pytest.mark.parametrize("limit", [10, 10_000])
def test_lookup_errors_propagate_with_and_without_broadcast(
    spark, awkward_dir, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        plans.pager_concurrent_lookup(
            spark, awkward_dir, lambda alert: 1 // 0
        ).collect()
    with pytest.raises(PythonException, match="TimeoutError"):
        plans.pager_concurrent_lookup(
            spark, awkward_dir, lambda alert: time.sleep(3)
        ).collect()


def test_lookups_are_distributed_across_partitions(spark, awkward_dir):
    def get_partition_id(alert):
        return str(TaskContext.get().partitionId())

    results = to_tuples(
        plans.pager_concurrent_lookup(spark, awkward_dir, get_partition_id)
    )
    assert len({partition_id for _, _, partition_id in results}) >= min(
        4, spark.sparkContext.defaultParallelism
    )
