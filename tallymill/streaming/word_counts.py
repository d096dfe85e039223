"""Streaming word counts over line tasks. Lines are deduplicated however late they are redelivered.

Lines are reduced to their word counts first, so neither the shuffle nor the state holds text.
Processed lines are tracked as ranges of line numbers, so the state grows with the number of gaps
in a file rather than its length.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.operators.word_counts import (
    merge_partial_totals,
    count_words,
    sum_counts,
)
from tallymill.sinks.results import write_noop
from tallymill.sinks.tables import AppendOnlyTable
from tallymill.streaming.live_tables import StreamingSummary, StreamingTable
from tallymill.streaming.redelivery import deduplicate_by_sequence

TOTAL_SCHEMA = "n_lines bigint, total_words bigint"


def _count_words_per_unique_line(
    line_tasks_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    counts_df = count_words(line_tasks_df).select(
        "file_path", "line_no", "n_words", *extra_cols
    )
    return deduplicate_by_sequence(
        counts_df.fillna({"n_words": 0}), "file_path", "line_no"
    )


class WordTotal(StreamingSummary):
    """Publishes the grand total, `n_lines` and `total_words`, after every batch."""

    SCHEMA = TOTAL_SCHEMA

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return sum_counts(_count_words_per_unique_line(stream))

    def read(self) -> DataFrame:
        return merge_partial_totals(super().read())


class HourlyWords(StreamingSummary):
    """Counts lines and words per hourly `read_at` window. Late lines update their own window."""

    SCHEMA = f"hour_start timestamp_ntz, {TOTAL_SCHEMA}"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        # Unlike `date_trunc`, `window` is independent of the session time zone.
        hour_start = F.window("read_at", "1 hour")["start"].alias("hour_start")
        valid_df = stream.where(F.isnotnull("read_at"))
        return sum_counts(
            _count_words_per_unique_line(valid_df, hour_start), by=["hour_start"]
        )


class FileCompletionTracker(StreamingTable):
    """Tracks per-file counts and reports each file's total in the batch that completes it."""

    STATE = (
        "file_path string, n_lines bigint, expected_lines bigint, total_words bigint"
    )

    @cached_property
    def _reports(self) -> AppendOnlyTable:
        schema = f"file_path string, {TOTAL_SCHEMA}, batch_id bigint"
        return AppendOnlyTable(self.spark, f"{self.path}/reports", schema)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            _count_words_per_unique_line(
                stream, F.col("file_path").alias("file"), "last_idx"
            )
            .groupBy(F.col("file").alias("file_path"))
            .agg(
                F.count("*").alias("n_lines"),
                F.max(F.col("last_idx") + 1).alias("expected_lines"),
                F.sum("n_words").alias("total_words"),
            )
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        return state_df.withColumn(
            "is_complete", F.col("n_lines").eqNullSafe(F.col("expected_lines"))
        )

    def write_changes(self, changes_df: DataFrame) -> DataStreamWriter:
        def append_reports(totals_df: DataFrame, batch_id: int) -> None:
            if self._reports.holds(batch_id):
                # Reported before a crash, but Spark's state may be uncommitted, so still run it.
                write_noop(totals_df)
            else:
                reports_df = totals_df.withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                )
                self._reports.append(
                    reports_df.drop("expected_lines", "is_complete"), batch_id
                )

        return (
            self.present(changes_df)
            .where("is_complete")
            .writeStream.foreachBatch(append_reports)
        )

    def reports(self) -> DataFrame:
        """Return the totals of completed files, each with the `batch_id` that completed it."""
        return self._reports.read()
