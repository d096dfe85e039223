"""Write a text column to a single file, parallelizing the work across tasks where possible."""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymill.filesystem import HadoopPath, ManagedDirectory
from tallymill.sources.text_folders import write_texts


def write_single_file(df: DataFrame, text_col: str, sort_col: str, path: str) -> None:
    """Write the non-empty texts to `path` in ascending `sort_col` order, each ending in LF.

    Range partitions are sorted and written in parallel, and the final file appears atomically.
    Filesystems with native concat, such as HDFS, merge the part files without copying data. On a
    locally mounted filesystem, tasks copy them to their offsets. Only on other filesystems does
    the data pass through the driver.
    """
    spark = df.sparkSession
    staging_dir = ManagedDirectory(spark, posixpath.dirname(path) or ".", "_parts")
    try:
        write_texts(
            df.where(F.col(text_col) != "").orderBy(sort_col),
            text_col,
            staging_dir.path,
        )
        part_names = [name for name in staging_dir.names() if name.startswith("part-")]
        part_names.sort(key=lambda name: int(name.split("-")[1]))
        all_parts = (
            HadoopPath(spark, f"{staging_dir.path}/{name}") for name in part_names
        )
        parts = list(filter(HadoopPath.size_in_bytes, all_parts))
        merged_file = HadoopPath(spark, f"{staging_dir.path}/whole")
        if len(parts) == 1:
            (merged_file,) = parts
        elif parts and merged_file.can_concat():
            merged_file.create_by_concat(parts)
        elif parts and merged_file.is_local():
            _concatenate_parts(parts, f"{staging_dir.resolve().path}/whole")
        else:
            merged_file.create_joined(parts)
        merged_file.move_to(HadoopPath(spark, path))
    finally:
        staging_dir.remove()


def _concatenate_parts(parts: Sequence[HadoopPath], target_path: str) -> None:
    """Copy each part file to a fixed offset in the target, so task retries are idempotent."""

    def copy_part(part: Row) -> None:
        with open(part.path, "rb") as source_file, open(
            target_path, "r+b"
        ) as target_file:
            target_file.seek(part.offset)
            shutil.copyfileobj(source_file, target_file)

    Path(target_path).touch()
    offsets = [0, *accumulate(part.size_in_bytes() for part in parts[:-1])]
    parts_table = pa.table(
        {"path": [part.resolve().path for part in parts], "offset": offsets}
    )
    parts[0].spark.createDataFrame(parts_table).foreach(copy_part)
