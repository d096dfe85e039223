"""Token frequency queries and approximate statistics that don't require a full word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.word_forecast import WordForecast, count_words_per_file
from tallymill.operators import estimates, vocabulary
from tallymill.plans import sql_fragments as sql
from tallymill.sources.tables import load_table
from tallymill.workspace import materialize, create_scratch_folder


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's occurrences and the number of uploaded files that contain it."""
    return vocabulary.token_frequencies(load_table(spark, data_dir, "text_files"))


WORD_FREQUENCIES_SQL = r"""
SELECT token, count(*) AS n_occurrences, count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(regexp_extract_all(file_text, '[^ \r\n]+')) AS token FROM text_files)
GROUP BY token
"""


def top_words_per_file(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` most frequent tokens in each file."""
    return vocabulary.top_tokens(load_table(spark, data_dir, "line_tasks"), n)


TOP_WORDS_SQL = f"""
WITH {sql.TASK_LINES}
SELECT file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, token) AS token_rank,
       token, count(*) AS n_occurrences
FROM (SELECT file_path, unnest(string_split(line_text, ' ')) AS token FROM task_lines)
WHERE token <> ''
GROUP BY file_path, token
QUALIFY token_rank <= 10
"""


def approx_total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total word count from a sample of lines."""
    return estimates.estimate_total_words(load_table(spark, data_dir, "line_tasks"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in each folder, including its subfolders."""
    return estimates.estimate_vocabulary(load_table(spark, data_dir, "line_tasks"))


def approx_line_word_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's words-per-line percentiles to help detect oversized lines."""
    return estimates.estimate_line_quantiles(load_table(spark, data_dir, "line_tasks"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens that account for at least 0.1% of all tokens, with estimated counts."""
    return estimates.estimate_frequent_tokens(load_table(spark, data_dir, "line_tasks"))


def learned_words_from_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a word count model, then return its predictions for a 20% holdout set."""
    file_counts_df = materialize(
        count_words_per_file(load_table(spark, data_dir, "text_files")), "counted"
    )
    is_held_out = F.col("file_id") % 5 == 0
    model_path = create_scratch_folder(spark, "word-forecast")
    WordForecast.fit(file_counts_df.where(~is_held_out)).save(model_path)
    return (
        WordForecast.load(spark, model_path)
        .predict(file_counts_df.where(is_held_out))
        .drop("file_path")
    )
