"""Exact token counts. Tokens are compared as written, with no case folding or normalization."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.text import line_tokens, tokenize_text, word_count
from tallymill.operators.word_counts import sum_or_zero
from tallymill.workspace import materialize_with_metrics

# Target bytes of (file, token) rows ranked per task, regardless of input size.
TASK_BYTES = 64 * 2**20
SPLITS_PER_TASK = 4
ROW_OVERHEAD_BYTES = 48


def token_frequencies(text_files: DataFrame) -> DataFrame:
    """Compute each token's total count (`n_occurrences`) and document frequency (`n_files`).

    Each file is a single row, so its tokens are deduplicated within the row. This avoids the
    shuffle of (file, token) pairs that a distinct count would need.
    """
    files = text_files.select(tokenize_text(F.col("file_text")).alias("tokens"))
    occurrences_then_distinct = F.concat("tokens", F.array_distinct("tokens"))
    exploded = files.withColumn("n_tokens", F.size("tokens")).select(
        "n_tokens", F.posexplode(occurrences_then_distinct).alias("place", "token")
    )
    is_occurrence = F.col("place") < F.col("n_tokens")
    return exploded.groupBy("token").agg(
        F.count_if(is_occurrence).alias("n_occurrences"),
        F.count_if(~is_occurrence).alias("n_files"),
    )


def explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode `line_text` into one row per `token` occurrence, dropping the original text."""
    return lines.withColumn("token", F.explode(line_tokens(F.col("line_text")))).drop(
        "line_text"
    )


def top_tokens(line_tasks: DataFrame, n: int = 10) -> DataFrame:
    """Return each file's `n` most frequent tokens by `token_rank`, breaking ties by code point.

    Token counts need far more memory than the shuffled text that Spark would use to size its
    tasks, so file sizes are estimated first and the task count scales with token volume. A small
    file is shuffled once and ranked within its partition. A large file is salted into splits whose
    partial counts are summed by (file, token) across many tasks, each emitting only its top `n`.
    """
    lines = line_tasks.select("file_path", "line_no", "line_text")
    sizes = lines.groupBy(F.col("file_path").alias("_path")).agg(
        F.sum(_bytes()).alias("_bytes")
    )
    sizes, _, total_bytes = materialize_with_metrics(
        sizes, "file-sizes", total=sum_or_zero("_bytes")
    )
    split_bytes = total_bytes // (SPLITS_PER_TASK * _task_count(lines, total_bytes)) + 1
    # Safe to broadcast: there are fewer large files than splits, and only a few splits per task.
    large_files = sizes.where(F.col("_bytes") > split_bytes)
    large_bytes = large_files.select(sum_or_zero("_bytes")).first()[0]
    with_sizes = lines.join(
        F.broadcast(large_files), F.equal_null("file_path", "_path"), "left"
    )

    small_file_lines = with_sizes.where(F.isnull("_bytes")).select(*lines.columns)
    salt = F.pmod(F.xxhash64("line_no"), F.ceil(F.col("_bytes") / split_bytes))
    large_file_lines = with_sizes.where(F.isnotnull("_bytes")).select(
        *lines.columns, salt.alias("_piece")
    )
    small_file_counts = _count_tokens(
        small_file_lines, _task_count(lines, total_bytes - large_bytes), "file_path"
    )
    large_file_counts = _count_tokens_two_stage(
        large_file_lines, _task_count(lines, large_bytes)
    )
    return _rank_tokens(small_file_counts, n).unionByName(
        _rank_tokens(large_file_counts, n)
    )


def _bytes() -> Column:
    """Estimate a line's size in bytes, counting one row for the line and one per token."""
    text = F.coalesce("line_text", F.lit(""))
    row_bytes = F.coalesce(F.octet_length("file_path"), F.lit(0)) + ROW_OVERHEAD_BYTES
    return F.octet_length(text) + (word_count(text) + 1) * row_bytes


def _task_count(lines: DataFrame, n_bytes: int) -> int:
    return max(
        math.ceil(n_bytes / TASK_BYTES),
        lines.sparkSession.sparkContext.defaultParallelism,
    )


def _count_tokens(lines: DataFrame, n_partitions: int, *by: str) -> DataFrame:
    tokens = explode_tokens(lines.repartition(n_partitions, *by).distinct())
    return tokens.groupBy(*by, "token").agg(F.count("*").alias("n_occurrences"))


def _count_tokens_two_stage(lines: DataFrame, n_partitions: int) -> DataFrame:
    # Deduplicate per input partition first so that a heavily duplicated line cannot cause skew.
    with_partition_id = lines.withColumn("_reader", F.spark_partition_id())
    locally_deduped = with_partition_id.repartition(
        n_partitions, "file_path", "line_no", "_reader"
    ).distinct()
    return (
        _count_tokens(
            locally_deduped.drop("_reader"), n_partitions, "file_path", "_piece"
        )
        .repartition(n_partitions, "file_path", "token")
        .groupBy("file_path", "token")
        .agg(sum_or_zero("n_occurrences").alias("n_occurrences"))
    )


def _rank_tokens(counts: DataFrame, n: int) -> DataFrame:
    rank_window = Window.partitionBy("file_path").orderBy(
        F.desc("n_occurrences"), "token"
    )
    top_n = counts.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= n
    )
    token_rank = F.col("rank").cast("bigint").alias("token_rank")
    return top_n.select("file_path", token_rank, "token", "n_occurrences")
