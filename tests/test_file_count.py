"""Counting one large file from a line offset, with a stop inside it."""

import gzip
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import word_count
from tallymill.sinks.tables import read_published
from tallymill.sources import large_files
from tallymill.sources.byte_ranges import FileChangedError
from tallymill.sources.large_files import IndexedFile
from tallymill.sources.line_numbers import numbered_lines
from tallymill.streaming.ledger import CountJournal
from tests import by_hand
from tests.helpers import assert_rows_equal

TEXT = (
    "".join(f"{'w ' * (n % 7)}{n}\r\n\r  \n" for n in range(400))
    + "x " * 600
    + "\nlast"
)
LINES = by_hand.lines(TEXT)


def total(lines):
    return [(len(lines), sum(map(by_hand.word_count, lines)))]


@pytest.fixture
def text_path(tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "401"})
    (tmp_path / "large.txt").write_bytes(TEXT.encode())
    return f"{tmp_path}/large.txt"


@pytest.fixture
def job(tmp_path):
    return f"{tmp_path}/job"


@pytest.mark.parametrize("stretch_lines", [1, 7, 5_000])
def test_index_records_offset_and_size_of_each_chunk(
    spark, text_path, job, stretch_lines
):
    line_sizes = list(map(len, TEXT.encode().splitlines(keepends=True)))
    chunks = {
        n: line_sizes[n : n + stretch_lines]
        for n in range(0, len(line_sizes), stretch_lines)
    }
    assert_rows_equal(
        word_count.index_file(spark, text_path, job, stretch_lines),
        [
            (n, sum(line_sizes[:n]), len(chunk), sum(chunk), len(LINES))
            for n, chunk in chunks.items()
        ],
    )


def test_reads_line_ranges_across_splits(spark, text_path, job):
    indexed_file = IndexedFile(spark, text_path, job, stretch_lines=50)
    assert indexed_file.n_lines == len(LINES)
    assert (
        indexed_file.lines(0, 5_000).select(F.spark_partition_id()).distinct().count()
        > 10
    )
    for start, stop in [
        (0, 1),
        (0, 500),
        (500, 5_000),
        (77, 78),
        (1_200, 1_201),
        (9, 9),
    ]:
        assert_rows_equal(
            indexed_file.lines(start, stop), list(enumerate(LINES))[start:stop]
        )
    assert_rows_equal(indexed_file.lines(5_000, 5_001), [])


def test_count_with_saved_index_reads_only_required_chunks(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/text"
    index_path = f"{tmp_path}/index"
    scanned_ranges = []
    Path(path).write_text("two words\n" * 1_000)
    word_count.index_file(spark, path, index_path, 100)

    def numbered_lines_spy(uri, ranges_df):
        scanned_ranges.extend(ranges_df.select("start", "end").collect())
        return numbered_lines(uri, ranges_df)

    monkeypatch.setattr(large_files, "numbered_lines", numbered_lines_spy)
    monkeypatch.setattr(large_files, "LineCensus", Mock(side_effect=AssertionError))
    totals_df = word_count.count_file(
        spark, path, f"{tmp_path}/job", 650, 800, index_path=index_path
    )
    assert_rows_equal(totals_df, [(150, 300)])
    assert scanned_ranges == [(6_000, 8_000)]


def test_stale_index_is_not_used_for_modified_file(spark, tmp_path):
    path = tmp_path / "text"
    index_path = f"{tmp_path}/index"
    path.write_text("a\nb\nc\nd\n")
    original_stat = path.stat()
    word_count.count_file(
        spark, str(path), f"{tmp_path}/old", 0, 2, index_path=index_path
    )
    indexed_file = IndexedFile(spark, str(path), index_path)

    path.write_text("a b\nc d\n")
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with pytest.raises(Exception, match="has changed since it was listed"):
        indexed_file.lines(0, 4).collect()
    with pytest.raises(FileChangedError, match="start a new count"):
        word_count.resume_file_count(spark, f"{tmp_path}/old")
    recount_df = word_count.count_file(
        spark, str(path), f"{tmp_path}/new", 1, index_path=index_path
    )
    assert_rows_equal(recount_df, [(1, 2)])


def test_count_stops_mid_file_and_resumes(spark, text_path, job, caplog):
    caplog.set_level("INFO", "tallymill")
    partial_totals_df = word_count.count_file(
        spark, text_path, job, 100, 650, lines_per_batch=400
    )
    assert_rows_equal(partial_totals_df, total(LINES[100:650]))
    assert word_count.get_count_progress(spark, job).first().line_offset == 650
    assert f"is at line 500 of {len(LINES)}, with 400 lines" in caplog.text
    for _ in range(2):
        assert_rows_equal(word_count.resume_file_count(spark, job), total(LINES[100:]))
    assert_rows_equal(read_published(spark, f"{job}/result"), total(LINES[100:]))


def test_stop_request_takes_effect_after_current_batch(
    spark, text_path, job, monkeypatch
):
    original_count = CountJournal.count

    def request_stop_and_count(journal, lines, **kwargs):
        word_count.stop_count(spark, job)
        original_count(journal, lines, **kwargs)

    monkeypatch.setattr(CountJournal, "count", request_stop_and_count)
    assert_rows_equal(
        word_count.count_file(spark, text_path, job, lines_per_batch=9),
        total(LINES[:9]),
    )
    assert_rows_equal(word_count.resume_file_count(spark, job), total(LINES[:18]))


def test_offset_past_eof_returns_zero_counts(spark, text_path, job):
    assert_rows_equal(
        word_count.count_file(spark, text_path, job, start_offset=10**12), [(0, 0)]
    )


def test_empty_and_compressed_files(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    (tmp_path / "text.gz").write_bytes(gzip.compress(TEXT.encode()))
    assert_rows_equal(
        word_count.count_file(spark, f"{tmp_path}/empty.txt", f"{tmp_path}/a"), [(0, 0)]
    )
    totals_df = word_count.count_file(spark, f"{tmp_path}/text.gz", f"{tmp_path}/b", 5)
    assert_rows_equal(totals_df, total(LINES[5:]))


def test_rejects_directory_with_multiple_files(spark, tmp_path, job):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / name).write_text("x\n")
    with pytest.raises(ValueError, match="must be one file"):
        word_count.count_file(spark, f"{tmp_path}/in", job)
