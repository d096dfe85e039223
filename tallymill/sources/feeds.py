"""Backfill a streaming job by replaying a stored table as incremental loads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.filesystem import HadoopPath, ManagedDirectory
from tallymill.workspace import get_shared_folder

DEFAULT_LOADS = 3


def feed(
    df: DataFrame, n_loads: int = DEFAULT_LOADS, ascending: str | None = None
) -> Iterator[DataFrame]:
    """Write `df` to a directory in loads, yielding a stream over that directory after each one.

    A job run on each yielded stream stops and restarts between loads. By default, rows are
    assigned to loads at random, so duplicates can arrive far apart. If `ascending` names an
    integer column, the loads cover ascending ranges of that column instead. The temporary copy of
    the data is deleted when the feed ends.
    """
    folder = ManagedDirectory(
        df.sparkSession, get_shared_folder(df.sparkSession), "feed"
    )
    try:
        yield from _deliver_loads(df, folder.path, n_loads, ascending)
    finally:
        folder.remove()


def _deliver_loads(
    df: DataFrame, root: str, n_loads: int, ascending: str | None
) -> Iterator[DataFrame]:
    spark = df.sparkSession
    load_no = (
        _range_bucket(df, ascending, n_loads)
        if ascending
        else F.floor(F.rand(0) * n_loads)
    )
    df.withColumn("load_no", load_no).write.partitionBy("load_no").parquet(
        f"{root}/waiting"
    )

    inbox = HadoopPath(spark, f"{root}/inbox")
    inbox.make_folder()
    stream = spark.readStream.schema(df.schema).parquet(
        inbox.path, recursiveFileLookup=True
    )
    for load_idx in range(n_loads):
        staged_dir = HadoopPath(spark, f"{root}/waiting/load_no={load_idx}")
        if staged_dir.exists():
            staged_dir.move_to(HadoopPath(spark, f"{inbox.path}/load-{load_idx}"))
        yield stream


def _range_bucket(df: DataFrame, column: str, n_loads: int) -> Column:
    probabilities = [i / n_loads for i in range(1, n_loads)]
    bounds = df.approxQuantile(column, probabilities, 0.01)
    return sum(((F.col(column) > bound).cast("int") for bound in bounds), F.lit(0))
