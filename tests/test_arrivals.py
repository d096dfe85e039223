"""Tests for streaming newly arrived files from a directory by byte range."""

import gzip
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.filesystem import ManagedDirectory
from tallymill.jobs import word_count
from tallymill.sources import text_source
from tallymill.sources.arrivals import FileArrivalWatcher
from tallymill.sources.text_folders import BYTE_ORDER_MARK
from tests import by_hand
from tests.helpers import ingest_new_lines, assert_rows_equal, delete_last_commit


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "_in [a]*").mkdir()
    return tmp_path / "_in [a]*"


@pytest.fixture
def job(tmp_path):
    return f"{tmp_path}/job"


def write_text_files(directory, texts):
    """Write the text files and return the rows expected from reading them."""
    for name, text in texts.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        data = text.encode()
        (directory / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return [(line,) for text in texts.values() for line in by_hand.lines(text)]


def expected_totals(lines):
    return [(len(lines), sum(by_hand.word_count(line) for (line,) in lines))]


def test_ingests_files_with_any_name_exactly_once_and_preserves_bom(spark, inbox, job):
    assert_rows_equal(ingest_new_lines(spark, inbox, job), [])
    first_rows = write_text_files(
        inbox, {"_a.txt": "x y\r\n\r\n", ".b": f"{BYTE_ORDER_MARK}  \nz", "later": ""}
    )
    assert_rows_equal(ingest_new_lines(spark, inbox, job), first_rows)
    second_rows = write_text_files(
        inbox, {"_old/day=1/[c]* %20": "é\r🎸", "d.gz": "packed\n" * 50, "later": "now"}
    )
    assert_rows_equal(ingest_new_lines(spark, inbox, job, 20), first_rows + second_rows)


@pytest.mark.parametrize(
    "options, drafts",
    [
        ([], ["_temporary/0/part-0", "big.txt._COPYING_"]),
        ([None, "[_.].*"], ["_a", ".b/c"]),
    ],
)
def test_in_progress_files_are_ignored_until_renamed(
    spark, inbox, job, options, drafts
):
    lines = write_text_files(inbox, {name: f"line of {name}" for name in drafts})
    assert_rows_equal(ingest_new_lines(spark, inbox, job, *options), [])
    for index, name in enumerate(drafts):
        (inbox / name).rename(inbox / f"{index}.txt")
    assert_rows_equal(ingest_new_lines(spark, inbox, job, *options), lines)


def test_word_count_resumes_mid_file_and_recovers_from_crash(spark, inbox, job):
    lines = write_text_files(
        inbox, {"_large.txt": BYTE_ORDER_MARK + "ab c\r\n\r\né\re \n" * 300}
    )
    partial_totals = word_count.start_count(
        spark, str(inbox), job, 1_506, max_batches=1
    ).first()
    assert 0.2 * len(lines) < partial_totals.n_lines < 0.4 * len(lines)
    assert_rows_equal(word_count.resume_count(spark, job), expected_totals(lines))
    delete_last_commit(job)
    assert_rows_equal(word_count.resume_count(spark, job), expected_totals(lines))


def test_batches_are_size_limited_and_split_across_tasks(spark, inbox, job, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "9",
        }
    )
    write_text_files(
        inbox,
        {"large": "a b\n" * 2_000} | {f"small-{n}": "c\n" * n for n in range(1, 40)},
    )
    assert FileArrivalWatcher(spark, str(inbox), job, 4_000).look() == 40
    assert FileArrivalWatcher(spark, str(inbox), job, 4_000).look() == 0
    ranges = spark.read.parquet(job, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS batch",
        "task_no",
        "coalesce(end, file_bytes) - start AS n_bytes",
    )
    batch_sizes = [row[-1] for row in ranges.groupBy("batch").sum("n_bytes").collect()]
    assert sorted(batch_sizes) == [1_560, 4_000, 4_000]
    assert (
        max(row[-1] for row in ranges.groupBy("batch", "task_no").sum().collect())
        <= 500
    )


def test_failed_poll_registers_no_files(spark, inbox, job, monkeypatch):
    def crash(*_):
        raise ConnectionError("crashed on purpose")

    lines = write_text_files(inbox, {"a": "x\ny\n"})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ManagedDirectory, "move_to", crash)
        ingest_new_lines(spark, inbox, job)
    assert_rows_equal(ingest_new_lines(spark, inbox, job), lines)


@pytest.mark.parametrize(
    "change, fault", [("gone", "is not a file"), ("grown", "its size")]
)
def test_file_changed_after_splitting_fails_unless_ignore_missing_files_is_set(
    spark, inbox, job, configure, change, fault
):
    write_text_files(inbox, {"cut": "a b c\nd\n", "whole": "e"})
    FileArrivalWatcher(spark, str(inbox), f"{job}/notices", 6).look()
    rewritten = write_text_files(inbox, {"whole": "read as it is now"})
    if change == "gone":
        (inbox / "cut").unlink()
    else:
        write_text_files(inbox, {"cut": "other and longer lines\n"})
    with pytest.raises(StreamingQueryException, match=fault):
        ingest_new_lines(spark, inbox, job)
    configure({"spark.sql.files.ignoreMissingFiles": "true"})
    assert_rows_equal(ingest_new_lines(spark, inbox, job), rewritten)


def test_polling_word_count_ingests_new_files_while_running(spark, inbox, job):
    def wait_for_lines(n_lines):
        while (
            not future.done()
            and word_count.get_count_progress(spark, job).first()[0] < n_lines
        ):
            time.sleep(0.2)

    lines = write_text_files(inbox, {"1.txt": "a b\n", "2._COPYING_": "c d e\n"})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            word_count.start_count, spark, str(inbox), job, every="1 second"
        )
        wait_for_lines(1)
        (inbox / "2._COPYING_").rename(inbox / ".2")
        wait_for_lines(2)
        word_count.stop_count(spark, job)
        assert_rows_equal(future.result(), expected_totals(lines))


def test_invalid_options_leave_no_job_state(spark, inbox, job):
    with pytest.raises(ValueError):
        word_count.start_count(spark, str(inbox), job, 0)
    with pytest.raises(re.error):
        word_count.start_count(spark, str(inbox), job, unfinished="*.tmp")
    assert_rows_equal(word_count.start_count(spark, str(inbox), job), [(0, 0)])


def test_job_started_on_builtin_file_source_resumes_on_same_source(
    spark, tmp_path, job, monkeypatch, caplog
):
    lines = write_text_files(tmp_path / "in", {"1.txt": "a b\n"})
    with monkeypatch.context() as patch:
        patch.setitem(text_source._ARROW_SCHEMES, "file", "unheard")
        assert_rows_equal(
            word_count.start_count(spark, f"{tmp_path}/in", job), expected_totals(lines)
        )
    assert "only the visible files" in caplog.text
    lines += write_text_files(tmp_path / "in", {"2.txt": "c\n"})
    assert_rows_equal(word_count.resume_count(spark, job), expected_totals(lines))
