"""Test streaming counters against a reference model that processes messages sequentially."""

import math
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace

import pytest

from tallymill.jobs import streams
from tallymill.plans import progress
from tallymill.sinks.tables import read_published
from tallymill.sources.tables import load_table
from tallymill.streaming import control, ordered_scan
from tallymill.streaming.control import StreamingCounters, WordCounter
from tests import by_hand
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    delete_last_commit,
    get_physical_plan,
    records,
)


def reference_replies(messages):
    """Return the expected replies and totals, tracking each counter's lines in Python lists."""

    def build_reply(seq, counter_id, op, state):
        if state is None:
            return seq, counter_id, op, None, 0, 0
        counted_lines = [
            line for line in state.passed[state.skipped :] if line is not None
        ]
        n_words = sum(map(by_hand.word_count, counted_lines))
        return seq, counter_id, op, state.path, len(state.passed), n_words

    state_by_counter, runs, replies = {}, [], []
    for seq, _, counter_id, op, path, offset, line in sorted(set(messages)):
        state = state_by_counter.get(counter_id)
        if op == "start":
            state = SimpleNamespace(
                path=path, skipped=max(offset or 0, 0), passed=[], waiting=None
            )
            state_by_counter[counter_id] = state
            runs.append((seq, counter_id, op, state))
        elif op == "get_offset":
            replies.append(build_reply(seq, counter_id, op, state))
        elif state and op == "line":
            (state.passed if state.waiting is None else state.waiting).append(line)
        elif state and op == "stop":
            state.waiting = state.waiting or []
        elif state and op == "resume":
            state.passed, state.waiting = state.passed + (state.waiting or []), None
    return replies, [build_reply(*run) for run in runs]


def generate_skewed_inbox(seed, n_messages):
    """Generate skewed messages: counter 0 receives over a third of them and is rarely restarted."""
    rng, messages = random.Random(seed), []
    for seq in sorted(rng.sample(range(-50, 2 * n_messages), n_messages)):
        counter_id = rng.choice([0, 0, 0, 1, 2, 3, 2**62])
        weights = [3 if counter_id else 0.3, 6, 6, 12, 60, 2]
        (op,) = rng.choices([*control.OPS, "STOP"], weights)
        path = rng.choice(["/a", "/b", None])
        offset = rng.choice([None, -2, 0, 3, 40, 2**62 + 1])
        line = rng.choice([None, "", "  ", " a  b ", "word " * rng.randrange(400)])
        messages.append((seq, None, counter_id, op, path, offset, line))
    return messages


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/inbox", f"{tmp_path}/job"


def test_only_processed_lines_advance_offset(spark, folders):
    batches = [
        [
            "line",
            "resume",
            "get_offset",
            "start",
            "line",
            "get_offset",
            "line",
            "stop",
            "line",
        ],
        ["get_offset", "line", "pause", "get_offset", "resume", "get_offset"],
        ["stop", "line", "start", "get_offset", "line", "line"],
    ]
    seqs = iter(range(99))
    for ops in batches:
        append_parquet_file(
            folders[0],
            "count_inbox",
            [(next(seqs), None, 7, o, "/a", 1, "x y") for o in ops],
        )
        replies = streams.control_counts(spark, *folders)
    columns = ["seq", "file_path", "lines_passed", "total_words"]
    assert_rows_equal(
        replies.select(columns),
        [
            (2, None, 0, 0),
            (5, "/a", 1, 0),
            (9, "/a", 2, 2),
            (12, "/a", 2, 2),
            (14, "/a", 4, 6),
            (18, "/a", 0, 0),
        ],
    )
    totals = spark.read.parquet(f"{folders[1]}/result")
    assert_rows_equal(totals.select(columns), [(3, "/a", 4, 6), (17, "/a", 2, 2)])


@pytest.mark.parametrize("cuts, span_bits", [([], 16), ([], 3), ([1, 700, 1_411], 5)])
def test_replies_do_not_depend_on_batches_or_crashes(
    spark, folders, monkeypatch, cuts, span_bits
):
    monkeypatch.setattr(ordered_scan, "SPAN_BITS", span_bits)
    (inbox, job), messages = folders, generate_skewed_inbox(0, 2_000)
    for start, end in pairwise([0, *cuts, len(messages)]):
        batch = messages[start:end] + messages[start:end:9]
        random.Random(start).shuffle(batch)
        for part in (batch[::2], batch[1::2]):
            append_parquet_file(inbox, "count_inbox", part)
        replies, totals = reference_replies(messages[:end])
        assert_rows_equal(streams.control_counts(spark, inbox, job), replies)
        assert_rows_equal(read_published(spark, f"{job}/result"), totals)
        delete_last_commit(job)
    assert sum(reply[-1] > 0 for reply in replies) > len(replies) / 4


def test_redelivered_messages_are_skipped_with_warning(spark, folders, caplog):
    messages = generate_skewed_inbox(1, 600)
    for batch in (messages[:300], messages[:300:4] + messages[300:]):
        append_parquet_file(folders[0], "count_inbox", batch)
        replies = streams.control_counts(spark, *folders)
    assert_rows_equal(replies, reference_replies(messages)[0])
    assert_rows_equal(
        streams.publish_counter_totals(spark, folders[1]),
        reference_replies(messages)[1],
    )
    n_redelivered = sum(message[3] != "STOP" for message in messages[:300:4])
    assert f"skipped {n_redelivered} commands" in caplog.text


def test_applying_summary_matches_sequential_processing():
    rng = random.Random(2)
    for _ in range(3_000):
        ops = rng.choices(range(len(control.OPS)), [1, 3, 3, 1, 12], k=14)
        messages = [
            (0, seq, op, rng.randrange(7), f"/{seq}") for seq, op in enumerate(ops)
        ]
        n_processed, sequential_counter = rng.randrange(13), WordCounter()
        for message in messages[:n_processed]:
            sequential_counter.take(message)
        summary_counter = replace(sequential_counter)
        redelivered = [
            message for message in messages[:n_processed] if rng.random() < 0.1
        ]
        last_seq = n_processed - 1 if n_processed else -math.inf
        summary_counter.leap(
            WordCounter.summarise(redelivered + messages[n_processed:]), last_seq
        )
        for message in messages[n_processed:]:
            sequential_counter.take(message)
        assert summary_counter == sequential_counter


@pytest.mark.parametrize("numbers", [[], [5], [2**63 - 1, -(2**63), 0, 7, 7]])
def test_packed_integers_round_trip(numbers):
    assert ordered_scan.unpack(ordered_scan.pack_integers(numbers)) == numbers


@pytest.mark.parametrize("gap", [1, 2**40])
def test_hot_key_is_preaggregated_to_one_row_per_span(spark, folders, monkeypatch, gap):
    n_messages = 3 * 2**ordered_scan.SPAN_BITS
    n_summaries = spark.sparkContext.accumulator(0)
    op = "CASE WHEN id = 0 THEN 'start' WHEN id % 4 = 1 THEN 'get_offset' ELSE 'line' END AS op"
    columns = "0L AS counter_id", op, "70000L AS line_offset", "'a b' AS line_text"
    spark.range(n_messages).selectExpr(f"id * {gap} AS seq", *columns).write.parquet(
        folders[0]
    )
    original_start = StreamingCounters._start
    original_leap = WordCounter.leap
    queries = []

    class InstrumentedCounter(WordCounter):
        def leap(self, *args):
            n_summaries.add(1)
            original_leap(self, *args)

    def patched_apply(scan, messages, _, original_apply=ordered_scan.OrderedScan.apply):
        return original_apply(scan, messages, InstrumentedCounter())

    monkeypatch.setattr(ordered_scan.OrderedScan, "apply", patched_apply)
    monkeypatch.setattr(
        StreamingCounters,
        "_start",
        lambda *a: queries.append(original_start(*a)) or queries[0],
    )
    assert streams.control_counts(spark, *folders).count() == n_messages // 4

    n_lines = 3 * n_messages // 4 - 1
    totals = read_published(spark, f"{folders[1]}/result")
    assert_rows_equal(totals, [(0, 0, "start", None, n_lines, 2 * (n_lines - 70_000))])
    assert n_summaries.value == int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan_pattern = r"WithState.*\n.*Sort.*\n.*Exchange hashpartitioning\(key.*\n.*InArrow summarise"
    assert re.search(plan_pattern, get_physical_plan(queries[0]))
    assert spark.read.load(f"{folders[1]}/checkpoint", "statestore").count() == 1


def test_counters_can_share_seq_values_across_full_int64_range(spark, folders):
    ops = {-(2**63): "start", -1: "line", 2**53 + 1: "line", 2**63 - 1: "get_offset"}
    messages = [
        (seq, None, n, op, "/a", n, "x y") for n in range(3) for seq, op in ops.items()
    ]
    append_parquet_file(folders[0], "count_inbox", messages * 2)
    assert_rows_equal(
        streams.control_counts(spark, *folders), reference_replies(messages)[0]
    )


def test_extracted_messages_drop_line_text(spark, small_dir):
    messages = control.extract_counter_messages(
        load_table(spark, small_dir, "count_inbox")
    )
    assert [name for name, dtype in messages.dtypes if dtype == "string"] == [
        "file_path"
    ]
    assert messages.where(f"op != {control.START} AND file_path IS NOT NULL").isEmpty()


def test_polling_counter_emits_replies_while_running(spark, folders):
    def wait_for_replies(n_replies):
        while not future.done() and (
            job.last_batch() < 0 or job.read().count() < n_replies
        ):
            time.sleep(0.2)

    job = StreamingCounters(spark, folders[1])
    ops = ["start", "line", "get_offset", "line", "get_offset"]
    messages = [(seq, None, 0, op, "/a", 0, "x y") for seq, op in enumerate(ops)]
    append_parquet_file(folders[0], "count_inbox", messages[:3])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.control_counts, spark, *folders, "100 milliseconds"
        )
        try:
            wait_for_replies(1)
            append_parquet_file(folders[0], "count_inbox", messages[3:])
            wait_for_replies(2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows_equal(future.result(), reference_replies(messages)[0])


def test_query_returns_replies_and_totals_for_every_run(spark, data_dir):
    messages = [
        tuple(vars(message).values()) for message in records(data_dir, "count_inbox")
    ]
    replies, totals = reference_replies(messages)
    assert_rows_equal(
        progress.word_count_live_control(spark, data_dir), replies + totals
    )
