"""Read and write directories of UTF-8 text files.

Lines are terminated by LF, CRLF or CR. Large files are split across tasks, so no file has to fit in
memory. `read_lines` includes every file and character, as `arrivals` does for streams. The other
two readers use Spark's built-in text source. They strip a leading byte-order mark and skip names
starting with '_' or '.', logging a warning for each skipped path.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import HadoopPath
from tallymill.sources import text_source
from tallymill.sources.byte_ranges import FileTree

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as one `line_text` row per line.

    The path is not glob-expanded, and an unreadable file fails the job. If Arrow can't open the
    filesystem, this logs a warning and falls back to Spark's built-in reader.
    """
    if can_read_ranges(spark, path):
        return text_source.scan(
            spark, text_source.resolve_tree_uri(spark, path), "line_text string"
        )
    _warn_hidden_paths(spark, path)
    return spark.read.text(path, recursiveFileLookup=True).toDF("line_text")


def can_read_ranges(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can open the path's filesystem, warning with the reason if not."""
    uri = text_source.resolve_tree_uri(spark, path)
    try:
        FileTree(uri)
    except (OSError, pa.ArrowException) as error:
        log.warning("reading only the visible files of %s: %s", path, error)
        return False
    return True


def stream_lines(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from non-hidden files arriving under `path`, in batches of whole files."""
    _warn_hidden_paths(spark, path)
    reader = spark.readStream
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.text(path, recursiveFileLookup=True).toDF("line_text")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one (`file_path`, `file_text`) row. Use for small, single-record files."""
    _warn_hidden_paths(spark, path)
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", F.col("value").alias("file_text"))


def write_texts(
    df: DataFrame, column: str, path: str, texts_per_file: int = 2**30
) -> None:
    """Append the texts in `column` to `path` so that `read_lines` returns exactly their lines.

    Many texts are written to each file to avoid overloading the filesystem with small files.
    """
    text = F.col(column)
    # The writer appends LF to every text, which also turns a trailing CR into a single CRLF.
    body_bytes = F.octet_length(text) - text.endswith("\n").cast("int")
    body = F.substring(text.cast("binary"), 1, body_bytes).cast("string")
    (
        df.where(text != "")
        .select(body.alias("value"))
        .write.option("maxRecordsPerFile", texts_per_file)
        .mode("append")
        .text(path)
    )


def _warn_hidden_paths(spark: SparkSession, path: str) -> None:
    for hidden_path in HadoopPath(spark, path).hidden_paths():
        log.warning("skipping %s, whose name hides it from Spark", hidden_path)
