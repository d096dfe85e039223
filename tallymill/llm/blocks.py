"""Apply vectorized functions to a column within Spark tasks, in size-bounded blocks of rows.

A block holds about BLOCK_BYTES of text, or a single longer text. Task memory therefore scales with
the block size and the longest text, not with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallymill.llm.frames import unique_column_name

BLOCK_BYTES = 2**20
# Assumed per-row overhead, so that blocks of short texts are also bounded.
ROW_BYTES = 512

_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * BLOCK_BYTES

Columns = Sequence[pa.Array | np.ndarray | list]


def valid_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def add_columns(
    rows: DataFrame,
    input_col: Column,
    schema: str,
    process_blocks: Callable[[Iterator[pa.Array]], Iterable[Columns]],
) -> DataFrame:
    """Add the columns in `schema`, which `process_blocks` yields for each input block in order.

    Only `input_col` is transferred from the JVM to Python.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    struct_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = (
            batch[start:end] for batch in batches for start, end in block_bounds(batch)
        )
        for columns in process_blocks(blocks):
            yield _to_struct_array(columns, fields)

    # The optimizer could inline a deterministic UDF into a downstream filter and evaluate it twice.
    block_udf = F.arrow_udf(evaluate, struct_type).asNondeterministic()
    result_col = unique_column_name(rows, "result")
    result_df = rows.withColumn(result_col, block_udf(input_col))
    return result_df.withColumns(
        {f.name: F.col(result_col)[f.name] for f in fields}
    ).drop(result_col)


def emit_rows(
    rows: DataFrame,
    schema: str,
    process_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Map each partition to new rows with `process_blocks`, sizing blocks by the first column."""
    _limit_arrow_batch_size(rows.sparkSession)
    fields = list(to_arrow_type(DataType.fromDDL(schema)))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start:end]
            for batch in batches
            for start, end in block_bounds(batch[0])
        )
        for columns in process_blocks(blocks):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(columns, fields))

    return rows.mapInArrow(evaluate, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches near the block size, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, _BATCH_BYTES)


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(map(_sizes, column.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def block_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the half-open row range [start, end) of each block in a column."""
    sizes = _sizes(column) + ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(column)])


def _to_struct_array(columns: Columns, fields: Sequence[pa.Field]) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)
