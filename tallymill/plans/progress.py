"""Queries that stop, resume and track the progress of word count jobs."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import HadoopPath
from tallymill.jobs import incremental, word_count
from tallymill.operators import progress
from tallymill.plans import sql_fragments as sql
from tallymill.sinks.tables import publish
from tallymill.sources.feeds import feed
from tallymill.sources.tables import load_table, table_path
from tallymill.sources.text_folders import write_texts
from tallymill.streaming.control import StreamingCounters
from tallymill.streaming.resumable import ResumableWordCount
from tallymill.workspace import create_scratch_folder


def resumable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the uploaded texts as a file stream, stopping after one batch and resuming."""
    texts = load_table(spark, data_dir, "text_files")
    root = create_scratch_folder(spark, "resumable-count")
    input_path = f"{root}/input"
    job_path = f"{root}/job"
    write_texts(texts, "file_text", input_path, texts.count() // 16 + 1)
    bytes_per_batch = math.ceil(0.4 * HadoopPath(spark, input_path).size_in_bytes()) + 1
    ResumableWordCount(spark, job_path).start(
        input_path, bytes_per_batch, max_batches=1
    )
    return word_count.resume_count(spark, job_path)


def word_count_offset_report(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-03-15 00:00:00"
) -> DataFrame:
    """Report a resumable job's offset before start and after a stop, resume and idle restart.

    The job stops after processing the files that were modified before `stop_at`.
    """
    texts = load_table(spark, data_dir, "text_files")
    is_before_stop = (
        F.col("modified_at") < F.lit(stop_at).cast("timestamp_ntz")
    ).eqNullSafe(True)
    root = create_scratch_folder(spark, "offset-report")
    input_path = f"{root}/input"
    job = ResumableWordCount(spark, f"{root}/job")

    offsets = {"before_start": job.offset()}
    write_texts(texts.where(is_before_stop), "file_text", input_path)
    job.start(input_path)
    job.stop()
    offsets["stopped"] = job.offset()
    write_texts(texts.where(~is_before_stop), "file_text", input_path)
    job.resume()
    offsets["resumed"] = job.offset()
    job.resume()
    offsets["idle_restart"] = job.offset()

    reports = (
        offset.select(F.lit(stage).alias("stage"), "*")
        for stage, offset in offsets.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), reports)


OFFSET_REPORT_SQL = f"""
WITH {sql.FILE_TOTALS}
SELECT 'before_start' AS stage, 0::BIGINT AS line_offset, 0::BIGINT AS total_words
UNION ALL
SELECT 'stopped', {sql.total("n_lines")}, {sql.total("total_words")}
FROM file_totals
WHERE modified_at < TIMESTAMP '2025-03-15 00:00:00'
UNION ALL
SELECT unnest(['resumed', 'idle_restart']), {sql.total("n_lines")}, {sql.total("total_words")}
FROM file_totals
"""


def word_count_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested word count from its start offset to the end of its file."""
    results = progress.count_from_offsets(
        load_table(spark, data_dir, "count_commands"),
        load_table(spark, data_dir, "line_tasks"),
    )
    return publish(results, create_scratch_folder(spark, "count-results"))


COUNTS_FROM_OFFSETS_SQL = f"""
WITH {sql.TASK_LINES},
jobs AS (
    SELECT DISTINCT seq, file_path, greatest(line_offset, 0) AS start_offset
    FROM count_commands
    WHERE op = 'start'
)
SELECT seq, file_path, start_offset, count(line_no) > 0 AS file_found,
       count(*) FILTER (line_no >= start_offset) AS n_lines,
       {sql.total("if(line_no >= start_offset, n_words, 0)")} AS total_words
FROM jobs LEFT JOIN task_lines USING (file_path)
GROUP BY seq, file_path, start_offset
"""


def word_count_live_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming counters' replies to offset requests, plus each job's total."""
    counters = StreamingCounters(spark, create_scratch_folder(spark, "live-counters"))
    replies = counters.catch_up(
        feed(load_table(spark, data_dir, "count_inbox"), ascending="seq")
    )
    return replies.union(counters.publish_totals())


COUNTER_REPLIES_SQL = f"""
WITH states AS (
    SELECT *, max(seq) FILTER (op = 'start') OVER log AS start_seq,
           arg_max(op, seq) FILTER (op IN ('start', 'stop', 'resume')) OVER log <> 'stop' AS is_on
    FROM (SELECT DISTINCT * FROM count_inbox)
    WINDOW log AS (PARTITION BY counter_id ORDER BY seq)
),
lines AS (
    SELECT seq, start_seq, {sql.words("line_text")} AS n_words,
           row_number() OVER (PARTITION BY start_seq ORDER BY seq) AS place
    FROM states WHERE op = 'line'
),
reports AS (
    SELECT *, if(op = 'start', max(seq) FILTER (is_on) OVER (PARTITION BY start_seq),
                 max(seq) FILTER (is_on) OVER (PARTITION BY start_seq ORDER BY seq)) AS last_on
    FROM states QUALIFY op IN ('start', 'get_offset')
)
SELECT r.seq, r.counter_id, r.op, job.file_path, count(place) AS lines_passed,
       {sql.total("if(place > coalesce(job.line_offset, 0), n_words, 0)")} AS total_words
FROM reports r
LEFT JOIN states job ON job.seq = r.start_seq
LEFT JOIN lines l ON l.start_seq = r.start_seq AND l.seq <= r.last_on
GROUP BY ALL
"""


def count_inbox_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's offset and totals as of each offset request in its inbox."""
    return progress.answer_offset_requests(load_table(spark, data_dir, "count_inbox"))


INBOX_OFFSETS_SQL = f"""
WITH messages AS (SELECT DISTINCT * FROM count_inbox),
states AS (
    SELECT seq, counter_id, op, {sql.words("line_text")} AS n_words,
           max(seq) FILTER (op = 'start') OVER log AS start_seq,
           arg_max(op, seq) FILTER (op IN ('start', 'stop', 'resume')) OVER log <> 'stop' AS is_on
    FROM messages
    WINDOW log AS (PARTITION BY counter_id ORDER BY seq)
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY start_seq ORDER BY seq) AS place
    FROM states WHERE op = 'line'
),
questions AS (
    SELECT *, max(seq) FILTER (is_on) OVER (PARTITION BY counter_id ORDER BY seq) AS last_on
    FROM states QUALIFY op = 'get_offset'
)
SELECT q.seq, q.counter_id, job.file_path, coalesce(q.is_on, false) AS is_active,
       count(place) AS line_offset,
       count(*) FILTER (place > coalesce(job.line_offset, 0)) AS n_lines,
       {sql.total("if(place > coalesce(job.line_offset, 0), l.n_words, 0)")} AS total_words
FROM questions q
LEFT JOIN messages job ON job.seq = q.start_seq
LEFT JOIN lines l ON l.start_seq = q.start_seq AND l.seq <= q.last_on
GROUP BY ALL
"""


def count_job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter's active flag and current file after each control command."""
    return progress.compute_job_states(
        load_table(spark, data_dir, "count_commands")
    ).drop("start_offset")


JOB_STATES_SQL = f"""
WITH {sql.JOB_STATES} SELECT seq, op, is_active, current_file, start_seq FROM job_states
"""


def word_count_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file checkpoints for a job that stops and resumes at doubling line offsets."""
    lines_path = table_path(data_dir, "line_tasks")
    return incremental.count_in_rounds(
        spark, lines_path, create_scratch_folder(spark, "staged-count")
    )


SAVED_PROGRESS_SQL = f"""
WITH {sql.TASK_LINES},
stretches AS (
    SELECT file_path, count(*) AS n_lines, sum(n_words) AS n_words,
           1 + len([n FOR n IN range(56) IF line_no >= 100::BIGINT << n]) AS round_no
    FROM task_lines
    GROUP BY file_path, round_no
)
SELECT file_path, round_no,
       sum(n_lines) OVER so_far::BIGINT AS n_lines, sum(n_words) OVER so_far::BIGINT AS total_words,
       lead(round_no) OVER so_far IS NULL AS finished
FROM stretches
WINDOW so_far AS (PARTITION BY file_path ORDER BY round_no)
"""


def progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines where the number of preceding words in the corpus is a multiple of 100."""
    return progress.running_progress(load_table(spark, data_dir, "text_files"))


PROGRESS_MARKS_SQL = f"""
WITH {sql.FILE_LINES}
SELECT file_id, line_no, row_number() OVER corpus - 1 AS line_idx,
       count(*) OVER () - 1 AS last_idx,
       (sum(n_words) OVER corpus - n_words)::BIGINT AS words_before
FROM file_lines
WINDOW corpus AS (ORDER BY file_id, line_no)
QUALIFY words_before % 100 = 0
"""


def running_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running line and word totals at each line, partitioned by file."""
    return progress.running_file_totals(load_table(spark, data_dir, "line_tasks")).drop(
        "n_words"
    )


RUNNING_WORDS_SQL = f"""
WITH {sql.TASK_LINES}
SELECT file_path, line_no,
       count(*) OVER so_far AS lines_done, sum(n_words) OVER so_far::BIGINT AS running_words
FROM task_lines
WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)
"""


def skip_corpus_lines(
    spark: SparkSession, data_dir: str, offset: int | None = None
) -> DataFrame:
    """Return the remaining lines from a corpus-wide resume offset (the midpoint by default)."""
    index = progress.LineIndex(load_table(spark, data_dir, "text_files"))
    return index.from_offset(index.n_lines // 2 if offset is None else offset)


REMAINING_LINES_SQL = f"""
WITH {sql.FILE_LINES}
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS line_idx, file_id, line_no, line_text
FROM file_lines
QUALIFY line_idx >= count(*) OVER () // 2
"""


def missing_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line ranges that the counter never received and that must be resent."""
    return progress.find_missing_ranges(load_table(spark, data_dir, "line_tasks"))


MISSING_RANGES_SQL = """
WITH fenced AS (
    SELECT file_path, line_no FROM line_tasks WHERE line_no >= 0
    UNION
    SELECT file_path, max(greatest(line_no, last_idx, -1)) + 1 FROM line_tasks GROUP BY file_path
)
SELECT file_path,
       lag(line_no, 1, -1) OVER (PARTITION BY file_path ORDER BY line_no) + 1 AS first_missing,
       line_no - 1 AS last_missing, line_no - first_missing AS n_missing
FROM fenced
QUALIFY n_missing > 0
"""


def safe_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's offset and total for resuming without skipping or recounting lines."""
    return progress.compute_resume_offsets(load_table(spark, data_dir, "line_tasks"))


RESUME_OFFSETS_SQL = f"""
WITH {sql.TASK_LINES},
absent AS (
    SELECT file_path, unnest([0, greatest(line_no + 1, 0)]) AS line_no FROM task_lines
    EXCEPT
    SELECT file_path, line_no FROM task_lines
),
offsets AS (SELECT file_path, min(line_no) AS resume_offset FROM absent GROUP BY file_path)
SELECT file_path, resume_offset,
       {sql.total("if(line_no BETWEEN 0 AND resume_offset - 1, n_words, 0)")} AS words_before,
       count(*) FILTER (line_no > resume_offset) AS lines_beyond
FROM task_lines JOIN offsets USING (file_path)
GROUP BY file_path, resume_offset
"""
