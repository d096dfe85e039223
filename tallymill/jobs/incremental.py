"""Incremental word counts that persist progress in tables to avoid counting text twice."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.keyed import latest_per_key
from tallymill.operators.word_counts import distinct_line_counts, text_totals
from tallymill.sinks.tables import publish, publish_if_absent, read_published
from tallymill.sources.tables import read_table


def recount_uploads(spark: SparkSession, load_path: str, totals_path: str) -> DataFrame:
    """Upsert word totals for a batch of uploaded files into the per-path totals table."""
    return upsert_word_totals(read_table(spark, load_path, "text_files"), totals_path)


def upsert_word_totals(text_files: DataFrame, totals_path: str) -> DataFrame:
    """Upsert word totals for a batch of files and return the latest version for each path.

    Versions are ordered by `modified_at`, with ties broken by the highest `file_id`. The upsert
    is therefore idempotent, and batches can be applied in any order.
    """
    spark = text_files.sparkSession
    versions = text_totals(text_files, "file_text").select(
        "file_path", "file_id", "modified_at", "n_lines", "total_words"
    )
    with suppress(FileNotFoundError):
        versions = versions.unionByName(read_published(spark, totals_path))
    return publish(
        latest_per_key(versions, "file_path", "modified_at", "file_id"), totals_path
    )


def count_in_rounds(
    spark: SparkSession, lines_path: str, job_path: str, first_limit: int = 100
) -> DataFrame:
    """Count words in rounds, checkpointing every file's progress after each round.

    The first round covers line numbers below `first_limit`, and each later round doubles the
    limit, so short files finish early and there are at most 64 rounds. A rerun resumes from the
    last checkpoint. The result has one row per file and round in which lines were counted.
    """
    line_tasks = read_table(spark, lines_path, "line_tasks")
    # Partition by round so that each line is read only once across all rounds.
    lines = publish_if_absent(
        spark,
        f"{job_path}/lines",
        partial(_assign_rounds, line_tasks, first_limit),
        ["round_no"],
    )
    round_numbers = sorted(lines.agg(F.collect_set("round_no")).first()[0])

    zero = F.lit(0).cast("bigint")
    state = (
        lines.groupBy("file_path")
        .agg(F.max("round_no").alias("last_round"))
        .withColumns(
            dict.fromkeys(["round_no", "line_offset", "n_lines", "total_words"], zero)
        )
        .withColumn("has_advanced", F.lit(False))
    )
    state_history = state
    for number in round_numbers:
        run_round = partial(_play_round, state, lines, number)
        state = publish_if_absent(spark, f"{job_path}/round-{number}", run_round)
        state_history = state_history.unionByName(state)

    is_finished = (F.col("round_no") == F.col("last_round")).alias("finished")
    progress = state_history.where("has_advanced")
    return progress.select(
        "file_path", "round_no", "n_lines", "total_words", is_finished
    )


def _assign_rounds(line_tasks: DataFrame, first_limit: int) -> DataFrame:
    quotient = F.expr(f"line_no div {first_limit:d}")
    doublings = F.when(quotient > 0, F.length(F.bin(quotient))).otherwise(0)
    return distinct_line_counts(line_tasks).withColumn(
        "round_no", (doublings + 1).cast("bigint")
    )


def _play_round(state: DataFrame, lines: DataFrame, number: int) -> DataFrame:
    """Return the state of the unfinished files, updated with one round's lines."""
    increments = lines.where(F.col("round_no") == number).select(
        "file_path",
        (F.col("line_no") + 1).alias("line_offset"),
        F.lit(1).alias("n_lines"),
        F.col("n_words").alias("total_words"),
        F.lit(True).alias("has_advanced"),
    )
    unfinished = state.where(F.col("last_round") >= number).withColumn(
        "has_advanced", F.lit(False)
    )
    return (
        unfinished.unionByName(increments, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.lit(number).cast("bigint").alias("round_no"),
            F.max("last_round").alias("last_round"),
            F.max("line_offset").alias("line_offset"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("total_words").alias("total_words"),
            F.max("has_advanced").alias("has_advanced"),
        )
    )
