"""Intermediate tables, size-checked broadcasts and bounded training samples."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import enrich, measure_table
from tallymill.operators.running import RunningSum, add_window_measures
from tallymill.operators.slicing import Slices
from tallymill.workspace import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous config values, with one entry for each running materialization.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the upstream shuffle files.

    The table survives executor loss. A join of two such tables also has a plain shuffle on each
    side, which lets adaptive query execution (AQE) split skewed partitions.
    """
    return materialize_steps(rows.sparkSession, label, lambda: rows)


def materialize_steps(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` as in `settle`, then delete its intermediate tables."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with _shuffle_cleanup_enabled(spark), scratch_scope():
        rows = build_df()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The last thread to exit restores the original session setting."""
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size allows it. Otherwise the join shuffles."""
    return F.broadcast(table) if measure_table(table).fits_broadcast else table


def join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a skew-aware inner join with a table that is unique on `key`, an integer or string.

    If the table is too large to broadcast, each hot key's rows are distributed across many tasks.
    This does not rely on AQE, which skips skew handling when the next step uses the join key.
    """
    match_col = unique_column_name(rows, "is_matched")
    flagged_table = table.withColumn(match_col, F.lit(True))
    return enrich(rows, flagged_table, key).where(match_col).drop(match_col)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def row_digest(*columns: str) -> Column:
    """Return a null-safe 16-byte hash of the given columns."""
    column_hashes = [
        F.coalesce(F.md5(F.col(name).cast("string")), F.lit("-")) for name in columns
    ]
    return F.unhex(F.md5(F.concat(*column_hashes)))


def sample_keys(rows: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Sample up to `n_keys` rows by the hash of `key`. The input must be unique on `key`."""
    return rows.orderBy(F.xxhash64(key), key).limit(n_keys)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a deterministic sample of up to `max_examples` rows of (doc_id, text, is_good).

    `labels` has `doc_id` and `quality`, where 1 is good and 0 is bad. Other values, null ids
    and ids without a document are ignored, and a document with both labels counts as bad.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(sample_keys(doc_labels, "doc_id", max_examples))
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.groupBy("doc_id", "is_good").agg(F.max("text").alias("text"))


def with_row_index(rows: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a 0-based row index following the order in which a single job wrote the rows to files.

    A scan returns files and splits in arbitrary order. The index is derived from the numbers in
    each file name and the row's index within that file, so the input must contain every row of the
    files. Rows not read directly from files are indexed in their current order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return with_row_index(settle(rows, "rows"), output_col)
    file_col, index_col, offset_col = (
        unique_column_name(rows, name) for name in ("file", "index", "start")
    )
    with_metadata = rows.withColumns(
        {file_col: metadata["file_path"], index_col: metadata["row_index"]}
    )
    sort_keys = {
        name: F.regexp_extract(
            file_col, r"/part-(\d+)-[^/]*-c(\d+)\.[^/]*$", group
        ).try_cast("bigint")
        for group, name in enumerate(["task", "turn"], start=1)
    }
    files = settle(
        with_metadata.groupBy(file_col).count().withColumns(sort_keys), "files"
    )
    end_offsets = add_window_measures(
        files,
        Slices.sample(files, *sort_keys, file_col),
        end=RunningSum(F.col("count")),
    )
    start_offsets = end_offsets.select(
        file_col, (F.col("end") - F.col("count")).alias(offset_col)
    )
    joined = with_metadata.join(broadcast_if_small(start_offsets), file_col)
    return joined.withColumn(output_col, F.col(offset_col) + F.col(index_col)).drop(
        file_col, index_col, offset_col
    )
