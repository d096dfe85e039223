"""Scratch space for intermediate tables, in the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _get_local_temp_folder().name
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallymill-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder and return its path."""
    folder = ManagedDirectory(spark, get_shared_folder(spark), label)
    created_folders = _scoped_folders.get()
    if created_folders is not None:
        created_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames built inside the block may read those folders, so write them out before it ends.
    """
    created_folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that reuse doesn't recompute it.

    Unlike a cache, the table survives executor loss, and each reader scans only the columns that
    it needs.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, label: str, **aggregates: Column) -> tuple:
    """Materialize `df` and return it with the row count and aggregates observed while writing."""
    observation, aggregates = Observation(), {"n_rows": F.count("*"), **aggregates}
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized_df = materialize(observed_df, label)
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in aggregates)
