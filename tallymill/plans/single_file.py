"""The uploaded texts as one large file: its line index, and a count that stops inside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import word_count
from tallymill.plans import sql_fragments as sql
from tallymill.sinks.single_file import write_single_file
from tallymill.sources.large_files import IndexedFile
from tallymill.sources.tables import load_table
from tallymill.streaming.file_count import FileWordCountJob
from tallymill.workspace import create_scratch_folder


def word_count_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count progress after skipping the file's first quarter, at halfway and at the end."""
    corpus_path = _write_corpus_file(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "file-count")
    n_lines = IndexedFile(spark, corpus_path, f"{scratch_dir}/index").n_lines

    job = FileWordCountJob(spark, f"{scratch_dir}/job")
    job.start(corpus_path, n_lines // 4, n_lines // 4 + 1, f"{scratch_dir}/index")
    stages = [
        ("started", *job.resume(n_lines // 4)),
        ("stopped", *job.resume(n_lines // 2)),
    ]
    word_count.resume_file_count(spark, f"{scratch_dir}/job")
    stages.append(("finished", *job.ledger.progress()))
    schema = "stage string, line_offset bigint, n_lines bigint, total_words bigint"
    return spark.createDataFrame(stages, schema)


FILE_STAGES_SQL = f"""
WITH {sql.FILE_LINES},
placed AS (SELECT row_number() OVER (ORDER BY file_id, line_no) AS place, n_words FROM file_lines),
stages AS (
    SELECT unnest(['started', 'stopped', 'finished']) AS stage,
           unnest([n // 4, n // 2, n]) AS line_offset, n // 4 AS skipped
    FROM (SELECT count(*) AS n FROM placed)
)
SELECT stage, line_offset, count(place) AS n_lines, {sql.total("n_words")} AS total_words
FROM stages LEFT JOIN placed ON place > skipped AND place <= line_offset
GROUP BY stage, line_offset
"""


def text_file_line_index(
    spark: SparkSession, data_dir: str, stretch_lines: int = 100
) -> DataFrame:
    """Return the byte offset and size of each chunk of `stretch_lines` lines in the file."""
    corpus_path = _write_corpus_file(spark, data_dir)
    index_path = create_scratch_folder(spark, "line-index")
    return word_count.index_file(spark, corpus_path, index_path, stretch_lines)


LINE_INDEX_SQL = r"""
WITH ended AS (
    SELECT file_id, regexp_extract_all(
        file_text || if(ends_with(file_text, chr(10)), '', chr(10)), '[^\r\n]*(\r\n|\r|\n)'
    ) AS lines
    FROM text_files WHERE file_text <> ''
),
placed AS (
    SELECT strlen(line) AS size, row_number() OVER (ORDER BY file_id, place) - 1 AS line_no
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM ended)
),
stretches AS (
    SELECT line_no // 100 * 100 AS first_line, count(*) AS n_lines, sum(size)::BIGINT AS n_bytes
    FROM placed GROUP BY first_line
)
SELECT first_line, (sum(n_bytes) OVER (ORDER BY first_line) - n_bytes)::BIGINT AS first_byte,
       n_lines, n_bytes, sum(n_lines) OVER ()::BIGINT AS file_lines
FROM stretches
"""


def _write_corpus_file(spark: SparkSession, data_dir: str) -> str:
    corpus_path = f"{create_scratch_folder(spark, 'single-file')}/texts.txt"
    texts_df = load_table(spark, data_dir, "text_files").select("file_id", "file_text")
    write_single_file(texts_df, "file_text", "file_id", corpus_path)
    return corpus_path
