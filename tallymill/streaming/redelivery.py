"""Deduplicate streams, regardless of how often or how late rows are redelivered."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType

# A key's sequence numbers are tracked in blocks of 2 ** BLOCK_BITS, spread across tasks. Spark
# resends a state entry to Python with every Arrow batch, so a block spans only a few batches.
BLOCK_BITS = 16
# Each Python call takes milliseconds, so keys are hashed into buckets that share calls and state
# entries. Like BLOCK_BITS, this must not change for the lifetime of a checkpoint.
KEY_BUCKETS = 4_096


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the first row for each value of `key_cols`. Only those columns are stored in state."""
    return deduplicate_locally(stream, *key_cols).dropDuplicates(list(key_cols))


def deduplicate_by_sequence(stream: DataFrame, key_col: str, seq_col: str) -> DataFrame:
    """Keep the first row per `key_col` and non-null integer `seq_col`, dropping both columns.

    Best for sequence numbers that are eventually contiguous, in any arrival order. The state holds
    only the boundaries of each block's contiguous ranges, so a complete block takes two integers.
    Each state entry concatenates the boundaries of all keys in a hash bucket.
    """
    block_size = 2**BLOCK_BITS
    # The keys' blocks share one axis, padded so that ranges of different keys never merge.
    stride = block_size + 1

    def filter_unseen_rows(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        keys, n_bounds, bounds = state.get if state.exists else ([], [], [])
        key_to_slot = {key: slot for slot, key in enumerate(keys)}
        bounds = np.repeat(np.arange(len(keys)) * stride, n_bounds) + np.array(
            bounds, np.int64
        )
        for first_pdf in filter(len, pdf_iter):
            # Process about as many rows at once as there are boundaries to avoid quadratic merging.
            extra_pdfs = list(islice(pdf_iter, len(bounds) // len(first_pdf)))
            pdf = pd.concat([first_pdf, *extra_pdfs]) if extra_pdfs else first_pdf
            row_slots = np.array(
                [
                    key_to_slot.setdefault(key, len(key_to_slot))
                    for key in pdf[key_col].tolist()
                ]
            )
            positions = row_slots * stride + pdf["_place"].to_numpy()
            positions, indices = np.unique(positions, return_index=True)
            is_new = np.searchsorted(bounds, positions, side="right") % 2 == 0
            # A boundary shared by two adjacent ranges cancels out, merging them.
            new_bounds = np.setxor1d(
                positions[is_new], positions[is_new] + 1, assume_unique=True
            )
            bounds = np.setxor1d(bounds, new_bounds, assume_unique=True)
            yield pd.DataFrame(
                {name: pdf[name].to_numpy()[indices[is_new]] for name in value_cols}
            )
        boundary_slots, bounds = np.divmod(bounds, stride)
        state.update(
            (list(key_to_slot), np.bincount(boundary_slots).tolist(), bounds.tolist())
        )

    value_schema = stream.drop(key_col, seq_col).schema
    value_cols = value_schema.names
    # pandas loses precision on integers with nulls and can't hold every date, so cast to string.
    value_exprs = [
        (
            F.col(field.name)
            if isinstance(field.dataType, IntegralType) and not field.nullable
            else F.col(field.name).cast("string")
        )
        for field in value_schema
    ]
    indexed_df = stream.select(
        F.col(key_col).cast("string"),
        F.shiftright(seq_col, BLOCK_BITS).alias("_block"),
        F.coalesce(F.pmod(seq_col, F.lit(block_size)), F.lit(0))
        .cast("int")
        .alias("_place"),
        *value_exprs,
    )
    output_schema = indexed_df.select(value_cols).schema
    state_schema = "keys array<string>, n_edges array<int>, edges array<int>"
    return (
        deduplicate_locally(indexed_df, key_col, "_block", "_place")
        .withColumn("_bucket", F.pmod(F.xxhash64(key_col), F.lit(KEY_BUCKETS)))
        .groupBy("_bucket", "_block")
        .applyInPandasWithState(
            filter_unseen_rows,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(*(F.col(field.name).cast(field.dataType) for field in value_schema))
    )


def deduplicate_locally(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on `key_cols` within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` sends every duplicate of a row to the same task, so a producer
    stuck in a retry loop would overload that task. No built-in operator deduplicates a stream
    within partitions. This keeps one row per key in each Arrow batch (10,000 rows by default).
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(key_cols).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = pa.Table.from_batches([keys]).group_by(
                list(key_cols), use_threads=False
            )
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
