"""Word counts over folders of text files, and over one large file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.word_counts import total_words, total_words_by_sentence
from tallymill.sinks.tables import publish
from tallymill.sources.arrivals import IN_PROGRESS_NAME_PATTERN
from tallymill.sources.large_files import IndexedFile
from tallymill.sources.line_numbers import LineCensus
from tallymill.sources.text_folders import read_lines
from tallymill.sources.text_source import resolve_tree_uri
from tallymill.streaming.file_count import DEFAULT_BATCH_LINES, FileWordCountJob
from tallymill.streaming.ledger import CountJournal
from tallymill.streaming.resumable import ResumableWordCount

log = logging.getLogger(__name__)


def count_by_line(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count words by line in a directory of text files and publish the total."""
    return _publish_total(total_words(read_lines(spark, input_path)), output_path)


def count_by_sentence(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count words by sentence in a directory of text files and publish the total."""
    return _publish_total(
        total_words_by_sentence(read_lines(spark, input_path)), output_path
    )


def ingest_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Recursively ingest all files in a directory, regardless of name, as numbered line tasks.

    The path is treated literally and may point to a single file. Tasks are published to
    <output_path>/lines. Files that cannot be fully read as UTF-8 are skipped with a warning and
    listed, with the reason, in <output_path>/unreadable.
    """
    line_census = LineCensus(spark, resolve_tree_uri(spark, input_path))
    report_path = f"{output_path}/unreadable"
    if n_unreadable := publish(line_census.unreadable(), report_path).count():
        log.warning("%d files could not be read; see %s", n_unreadable, report_path)
    return publish(
        line_census.lines().withColumn("read_at", F.localtimestamp()),
        f"{output_path}/lines",
    )


def start_count(
    spark: SparkSession,
    input_path: str,
    job_path: str,
    bytes_per_batch: int | None = None,
    every: str | None = None,
    max_batches: int | None = None,
    unfinished: str = IN_PROGRESS_NAME_PATTERN,
) -> DataFrame:
    """Start a resumable directory word count and publish the running total to <job_path>/result.

    Files are skipped only if their name or their directory's name matches the regex `unfinished`.
    """
    job = ResumableWordCount(spark, job_path)
    job.start(input_path, bytes_per_batch, every, max_batches, unfinished)
    return _publish_total(job.read(), f"{job_path}/result")


def resume_count(
    spark: SparkSession,
    job_path: str,
    every: str | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Resume a directory word count and publish the running total to <job_path>/result."""
    job = ResumableWordCount(spark, job_path)
    job.resume(every, max_batches)
    return _publish_total(job.read(), f"{job_path}/result")


def index_file(
    spark: SparkSession,
    input_path: str,
    index_path: str,
    stretch_lines: int | None = None,
) -> DataFrame:
    """Index a text file by line number and byte offset, unless its index is up to date."""
    return IndexedFile(spark, input_path, index_path, stretch_lines).index


def count_file(
    spark: SparkSession,
    input_path: str,
    job_path: str,
    start_offset: int = 0,
    stop_offset: int | None = None,
    lines_per_batch: int = DEFAULT_BATCH_LINES,
    index_path: str | None = None,
) -> DataFrame:
    """Count words in a file between two line offsets and publish the total to <job_path>/result.

    If `index_path` points to an index from an earlier job or `index_file`, only that range is read.
    """
    FileWordCountJob(spark, job_path).start(
        input_path, start_offset, lines_per_batch, index_path
    )
    return resume_file_count(spark, job_path, stop_offset)


def resume_file_count(
    spark: SparkSession, job_path: str, stop_offset: int | None = None
) -> DataFrame:
    """Resume a single-file word count and publish the running total to <job_path>/result."""
    job = FileWordCountJob(spark, job_path)
    job.resume(stop_offset)
    return _publish_total(job.ledger.read(), f"{job_path}/result")


def stop_count(spark: SparkSession, job_path: str) -> None:
    """Signal a running job, in this or another process, to stop after its current batch."""
    CountJournal(spark, job_path).record("stop")


def get_count_progress(spark: SparkSession, job_path: str) -> DataFrame:
    """Log and return the committed line and word counts of a directory or single-file job."""
    offset_df = CountJournal(spark, job_path).offset()
    log.info("offset: %s", offset_df.first().asDict())
    return offset_df


def _publish_total(total: DataFrame, output_path: str) -> DataFrame:
    published_df = publish(total, output_path)
    log.info("total: %s", published_df.first().asDict())
    return published_df
