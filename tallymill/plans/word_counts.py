"""Word count queries at the corpus, folder, file, line and sentence level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import incremental, word_count
from tallymill.operators import word_counts
from tallymill.plans import sql_fragments as sql
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table
from tallymill.sources.text_folders import write_texts
from tallymill.streaming.word_counts import (
    FileCompletionTracker,
    HourlyWords,
    WordTotal,
)
from tallymill.workspace import create_scratch_folder


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: write the uploaded texts to a folder and count words by line."""
    scratch_dir = create_scratch_folder(spark, "word-count")
    write_texts(
        load_table(spark, data_dir, "text_files"), "file_text", f"{scratch_dir}/input"
    )
    return word_count.count_by_line(
        spark, f"{scratch_dir}/input", f"{scratch_dir}/total"
    )


WORD_TOTAL_SQL = f"""
WITH {sql.FILE_LINES}
SELECT count(*) AS n_lines, {sql.total("n_words")} AS total_words FROM file_lines
"""


def sentence_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded texts to a folder and count words by sentence."""
    scratch_dir = create_scratch_folder(spark, "sentence-count")
    write_texts(
        load_table(spark, data_dir, "text_files"), "file_text", f"{scratch_dir}/input"
    )
    return word_count.count_by_sentence(
        spark, f"{scratch_dir}/input", f"{scratch_dir}/total"
    )


SENTENCE_TOTAL_SQL = f"""
WITH {sql.FILE_LINES}
SELECT count(*) AS n_sentences, {sql.total(sql.words("sentence"))} AS total_words
FROM (SELECT unnest({sql.sentences("line_text")}) AS sentence FROM file_lines)
"""


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total line and word counts directly from the documents table."""
    documents_df = load_table(spark, data_dir, "documents")
    return word_counts.merge_partial_totals(
        word_counts.text_totals(documents_df, "text")
    )


DOCUMENT_TOTAL_SQL = f"""
SELECT count(*) AS n_lines, {sql.total(sql.words("line"))} AS total_words
FROM (SELECT unnest({sql.lines("text")}) AS line FROM documents)
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, lines and words by source and language."""
    document_totals_df = word_counts.text_totals(
        load_table(spark, data_dir, "documents"), "text"
    )
    return document_totals_df.groupBy("source", "lang").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("total_words").alias("total_words"),
    )


DOCUMENT_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT doc_id, unnest({sql.lines("text")}) AS line FROM documents)
SELECT source, lang, count(DISTINCT doc_id) AS n_documents, count(line) AS n_lines,
       {sql.total(sql.words("line"))} AS total_words
FROM documents LEFT JOIN lines USING (doc_id)
GROUP BY source, lang
"""


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each uploaded file into one row per line, with its line number."""
    texts_df = load_table(spark, data_dir, "text_files").select("file_id", "file_text")
    return word_counts.explode_lines(texts_df, "file_text")


NUMBERED_LINES_SQL = (
    f"WITH {sql.FILE_LINES} SELECT file_id, line_no, line_text FROM file_lines"
)


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each distinct line task."""
    return word_counts.distinct_line_counts(load_table(spark, data_dir, "line_tasks"))


WORDS_PER_LINE_SQL = (
    f"WITH {sql.TASK_LINES} SELECT file_path, line_no, n_words FROM task_lines"
)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode distinct line tasks into sentences, each with its position and word count."""
    lines_df = word_counts.deduplicate_lines(load_table(spark, data_dir, "line_tasks"))
    return word_counts.count_words(word_counts.explode_sentences(lines_df), "sentence")


SPLIT_SENTENCES_SQL = f"""
WITH {sql.TASK_LINES}
SELECT *, {sql.words("sentence")} AS n_words
FROM (
    SELECT file_path, line_no,
           generate_subscripts(pieces, 1) - 1 AS sentence_no, unnest(pieces) AS sentence
    FROM (SELECT *, {sql.sentences("line_text")} AS pieces FROM task_lines)
)
"""


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-based and sentence-based totals for each uploaded file."""
    file_totals_df = word_counts.text_totals(
        load_table(spark, data_dir, "text_files"), "file_text"
    )
    return file_totals_df.drop("modified_at").withColumnRenamed(
        "total_words", "words_by_line"
    )


WORDS_PER_FILE_SQL = f"""
WITH {sql.FILE_TOTALS},
sentences AS (SELECT file_id, unnest({sql.sentences("line_text")}) AS sentence FROM file_lines)
SELECT file_id, file_path, n_lines, total_words AS words_by_line, count(sentence) AS n_sentences,
       {sql.total(sql.words("sentence"))} AS words_by_sentence
FROM file_totals LEFT JOIN sentences USING (file_id)
GROUP BY ALL
"""


def words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and words in each folder, including its subfolders."""
    return word_counts.folder_totals(load_table(spark, data_dir, "text_files"))


WORDS_PER_FOLDER_SQL = f"""
WITH {sql.FILE_TOTALS}
SELECT file_path[:cut] AS folder, count(*) AS n_files,
       {sql.total("n_lines")} AS n_lines, {sql.total("total_words")} AS total_words
FROM (SELECT *, unnest(generate_series(1, length(file_path))) AS cut FROM file_totals)
WHERE file_path[cut] = '/'
GROUP BY folder
"""


def line_sentence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose line-based and sentence-based word counts differ."""
    return word_counts.find_word_count_mismatches(
        load_table(spark, data_dir, "line_tasks")
    )


LINE_SENTENCE_GAPS_SQL = f"""
WITH {sql.TASK_LINES}
SELECT file_path, line_no, n_words AS words_by_line,
       coalesce(list_sum([{sql.words("s")} FOR s IN ({sql.sentences("line_text")})]), 0)::BIGINT
           AS words_by_sentence
FROM task_lines
WHERE words_by_line <> words_by_sentence
"""


def recount_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals from two batches of uploads, keeping the latest version of each path."""
    uploads_df = load_table(spark, data_dir, "text_files")
    totals_path = create_scratch_folder(spark, "path-totals")
    is_first_batch = F.xxhash64("file_id") < 0
    incremental.upsert_word_totals(uploads_df.where(is_first_batch), totals_path)
    return incremental.upsert_word_totals(
        uploads_df.where(~is_first_batch), totals_path
    ).drop("modified_at")


PATH_TOTALS_SQL = f"""
WITH {sql.FILE_TOTALS}
SELECT DISTINCT ON (file_path) file_path, file_id, n_lines, total_words
FROM file_totals
ORDER BY modified_at DESC NULLS LAST, file_id DESC
"""


def stream_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running word total over the line task stream."""
    job = WordTotal(spark, create_scratch_folder(spark, "word-total"))
    return job.catch_up(feed(load_table(spark, data_dir, "line_tasks")))


TASK_TOTAL_SQL = f"""
WITH {sql.TASK_LINES}
SELECT count(*) AS n_lines, {sql.total("n_words")} AS total_words FROM task_lines
"""


def stream_file_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each file's progress and completion status, allowing for out-of-order lines."""
    job = FileCompletionTracker(spark, create_scratch_folder(spark, "file-completion"))
    return job.catch_up(feed(load_table(spark, data_dir, "line_tasks")))


FILE_COMPLETION_SQL = f"""
WITH {sql.TASK_LINES}
SELECT file_path, count(*) AS n_lines, max(last_idx) + 1 AS expected_lines,
       {sql.total("n_words")} AS total_words,
       coalesce(n_lines = expected_lines, false) AS is_complete
FROM task_lines
GROUP BY file_path
"""


def stream_hourly_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput in lines and words over the line task stream."""
    job = HourlyWords(spark, create_scratch_folder(spark, "hourly-words"))
    return job.catch_up(feed(load_table(spark, data_dir, "line_tasks")))


HOURLY_WORDS_SQL = f"""
WITH {sql.TASK_LINES}
SELECT date_trunc('hour', read_at) AS hour_start, count(*) AS n_lines,
       {sql.total("n_words")} AS total_words
FROM task_lines
WHERE read_at IS NOT NULL
GROUP BY hour_start
"""
