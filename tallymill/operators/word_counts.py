"""Word counts by line and by sentence. `functions.text` defines the tokenization rules.

Texts are reduced to counts in the task that reads them, so counting never shuffles raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import enclosing_folders, parent_folder
from tallymill.functions.text import (
    split_lines,
    split_sentences,
    sum_over_array,
    word_count,
)
from tallymill.operators.projection import compute_once


def explode_lines(texts: DataFrame, column: str) -> DataFrame:
    """Explode each text into one row per line, with a zero-based `line_no` and `line_text`."""
    lines = F.posexplode(split_lines(F.col(column))).alias("line_no", "line_text")
    exploded = texts.select("*", lines).drop(column)
    return exploded.withColumn("line_no", F.col("line_no").cast("bigint"))


def explode_sentences(lines: DataFrame) -> DataFrame:
    """Explode `line_text` into one row per sentence, with `sentence_no` and `sentence`."""
    sentences = F.posexplode(split_sentences(F.col("line_text"))).alias(
        "sentence_no", "sentence"
    )
    exploded = lines.select("*", sentences).drop("line_text")
    return exploded.withColumn("sentence_no", F.col("sentence_no").cast("bigint"))


def count_words(rows: DataFrame, column: str = "line_text") -> DataFrame:
    """Add `n_words`, the word count of `column`."""
    return rows.withColumn("n_words", word_count(F.col(column)))


def deduplicate_lines(line_tasks: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping their text. Prefer `distinct_line_counts` if it isn't needed."""
    return line_tasks.select("file_path", "line_no", "line_text").distinct()


def line_counts(line_tasks: DataFrame) -> DataFrame:
    """Return (`file_path`, `line_no`, `n_words`) for each row, including duplicates."""
    return count_words(line_tasks).select("file_path", "line_no", "n_words")


def distinct_line_counts(line_tasks: DataFrame) -> DataFrame:
    """Return `line_counts` with duplicates removed."""
    return line_counts(line_tasks).distinct()


def sum_counts(
    counted: DataFrame, by: Sequence[str] = (), unit: str = "n_lines"
) -> DataFrame:
    """Aggregate the row count as `unit` and the sum of `n_words` as `total_words`."""
    return counted.groupBy(*by).agg(
        F.count("*").alias(unit), sum_or_zero("n_words").alias("total_words")
    )


def merge_partial_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Sum partial totals. Without `by`, empty input returns one row of zeros."""
    return totals.groupBy(*by).agg(
        sum_or_zero("n_lines").alias("n_lines"),
        sum_or_zero("total_words").alias("total_words"),
    )


def total_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_lines` and `total_words`. Without `by`, the result is always exactly one row."""
    return sum_counts(count_words(lines), by)


def total_words_by_sentence(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split lines into sentences and compute `n_sentences` and `total_words`.

    This can differ from `total_words`: 'a . b' has three words, but its sentences have two.
    """
    return sum_counts(
        count_words(explode_sentences(lines), "sentence"), by, unit="n_sentences"
    )


def text_totals(texts: DataFrame, column: str) -> DataFrame:
    """Replace each text with its line-based and sentence-based totals, without a shuffle.

    The totals are `n_lines`, `total_words`, `n_sentences` and `words_by_sentence`. Columns
    that aren't used downstream are pruned and never computed.
    """
    lines = F.col("_lines")
    sentences = F.col("_sentences")
    return (
        texts.withColumn("_lines", split_lines(F.col(column)))
        .withColumn("_sentences", F.flatten(F.transform(lines, split_sentences)))
        .withColumns(
            {
                "n_lines": F.size(lines).cast("bigint"),
                "total_words": sum_over_array(lines, word_count),
                "n_sentences": F.size(sentences).cast("bigint"),
                "words_by_sentence": sum_over_array(sentences, word_count),
            }
        )
        .drop(column, "_lines", "_sentences")
    )


def folder_totals(text_files: DataFrame) -> DataFrame:
    """Compute `n_files`, `n_lines` and `total_words` per `folder`, including subfolders."""
    files = text_totals(text_files, "file_text").withColumn("n_files", F.lit(1))
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_files", "n_lines", "total_words")
    ]
    parent_totals = files.groupBy(
        parent_folder(F.col("file_path")).alias("parent")
    ).agg(*sum_exprs)
    exploded = parent_totals.withColumn(
        "folder", F.explode(enclosing_folders(F.col("parent")))
    )
    return exploded.groupBy("folder").agg(*sum_exprs)


def find_word_count_mismatches(line_tasks: DataFrame) -> DataFrame:
    """Return the lines where `words_by_line` differs from `words_by_sentence`."""
    line = F.col("line_text")
    counted = compute_once(
        line_tasks.where(line.contains(". ")),
        words_by_line=word_count(line),
        words_by_sentence=sum_over_array(split_sentences(line), word_count),
    )
    return (
        counted.where(F.col("words_by_line") != F.col("words_by_sentence"))
        .select("file_path", "line_no", "words_by_line", "words_by_sentence")
        .distinct()
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
