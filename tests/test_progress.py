"""Tests for stopping word count jobs and resuming them from checkpoints."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tallymill.jobs import incremental, word_count
from tallymill.operators.progress import LineIndex, running_progress
from tallymill.sinks.tables import read_published
from tallymill.streaming.resumable import ResumableWordCount
from tests.helpers import assert_rows_equal, append_parquet_file, create_df


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def job(tmp_path):
    return f"{tmp_path}/job"


def test_repeated_counts_are_independent(spark, inbox, job, caplog):
    caplog.set_level("INFO", "tallymill")
    (inbox / "sub").mkdir()
    (inbox / "sub/a.txt").write_bytes(b"a . b\r\n\r\n")
    for _ in range(2):
        assert_rows_equal(word_count.count_by_line(spark, str(inbox), job), [(2, 4)])
    assert "'total_words': 4" in caplog.text
    assert_rows_equal(word_count.count_by_sentence(spark, str(inbox), job), [(3, 3)])


def test_resumed_count_processes_only_new_files(spark, inbox, job):
    assert_rows_equal(word_count.get_count_progress(spark, job), [(0, 0)])
    (inbox / "1.txt").write_bytes(b"a b c\n\nd \n")
    assert_rows_equal(word_count.start_count(spark, str(inbox), job), [(3, 5)])
    (inbox / "1.txt").write_bytes(b"counted already, so never read again\n")
    (inbox / "2.txt").write_bytes(b"e  f\r\n \rg")
    assert_rows_equal(word_count.resume_count(spark, job), [(6, 9)])
    assert_rows_equal(word_count.resume_count(spark, job), [(6, 9)])
    assert_rows_equal(word_count.get_count_progress(spark, job), [(6, 9)])
    assert_rows_equal(read_published(spark, f"{job}/result"), [(6, 9)])


def test_count_can_stop_after_each_batch(spark, inbox, job):
    for file_no in range(4):
        (inbox / f"{file_no}.txt").write_text("a b\n")
    assert_rows_equal(
        word_count.start_count(spark, str(inbox), job, 4, max_batches=1), [(1, 2)]
    )
    assert_rows_equal(word_count.resume_count(spark, job, max_batches=1), [(2, 4)])
    assert_rows_equal(word_count.resume_count(spark, job, max_batches=1), [(3, 6)])
    assert_rows_equal(word_count.resume_count(spark, job), [(4, 8)])


def test_stop_request_terminates_polling_count(spark, inbox, job):
    (inbox / "1.txt").write_text("a b\n")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            word_count.start_count, spark, str(inbox), job, every="1 second"
        )
        while (
            not future.done()
            and word_count.get_count_progress(spark, job).first().line_offset == 0
        ):
            time.sleep(0.2)
        word_count.stop_count(spark, job)
        assert_rows_equal(future.result(), [(1, 2)])
    assert not spark.streams.active


def test_rejects_resume_before_start_and_duplicate_start(spark, inbox, job):
    counter = ResumableWordCount(spark, job)
    with pytest.raises(FileNotFoundError):
        counter.resume()
    counter.start(str(inbox))
    with pytest.raises(FileExistsError):
        counter.start(str(inbox))


def test_line_index_reads_corpus_from_offset(spark):
    files = [
        (9, "/b", None, "c\nd\n"),
        (5, "/n", None, None),
        (2, "/a", None, "a\r\n\nb"),
    ]
    index = LineIndex(create_df(spark, "text_files", files))
    lines = [
        (0, 2, 0, "a"),
        (1, 2, 1, ""),
        (2, 2, 2, "b"),
        (3, 9, 0, "c"),
        (4, 9, 1, "d"),
    ]
    for offset in (0, 2, 3, 5, 99):
        assert_rows_equal(index.from_offset(offset), lines[offset:])


def test_progress_uses_running_total_before_current_line(spark):
    files_df = create_df(spark, "text_files", [(1, "/a", None, "a b\n  \nc\nd\ne")])
    progress_df = running_progress(files_df, every=2).select(
        "line_idx", "last_idx", "words_before"
    )
    assert_rows_equal(progress_df, [(0, 4, 0), (1, 4, 2), (2, 4, 2), (4, 4, 4)])


def test_recount_ignores_stale_and_duplicate_uploads(spark, tmp_path, job):
    uploaded_at = datetime(2025, 3, 1, 12)
    newer_path = append_parquet_file(
        tmp_path / "newer", "text_files", [(1, "/a", uploaded_at, "x y")]
    )
    older_path = append_parquet_file(
        tmp_path / "older", "text_files", [(2, "/a", None, "x"), (3, "/b", None, None)]
    )
    for input_path in (newer_path, older_path, older_path, newer_path):
        totals_df = incremental.recount_uploads(spark, input_path, job)
    assert_rows_equal(totals_df, [("/a", 1, uploaded_at, 1, 2), ("/b", 3, None, 0, 0)])


def test_count_in_rounds_resumes_after_failure(spark, tmp_path, job, monkeypatch):
    tasks = [("/a", n, None, "x y", None) for n in (0, 1, 2, 9)] + [
        ("/b", 1, None, "", None)
    ]
    lines_path = append_parquet_file(tmp_path / "lines", "line_tasks", tasks)
    run_round, attempts = incremental._play_round, []

    def fail_once(state, lines, round_no):
        attempts.append(round_no)
        if attempts == [1, 2]:
            raise ConnectionError("lost on purpose")
        return run_round(state, lines, round_no)

    monkeypatch.setattr(incremental, "_play_round", fail_once)
    with pytest.raises(ConnectionError):
        incremental.count_in_rounds(spark, lines_path, job, first_limit=2)
    assert_rows_equal(
        incremental.count_in_rounds(spark, lines_path, job, first_limit=2),
        [
            ("/a", 1, 2, 4, False),
            ("/a", 2, 3, 6, False),
            ("/a", 4, 4, 8, True),
            ("/b", 1, 1, 1, True),
        ],
    )
    assert attempts == [1, 2, 2, 4]
