"""Lookup joins that handle heavily skewed join keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import fill_template
from tallymill.operators.slicing import IS_SPLIT_COLUMN, SLICE_COLUMN, Slices

MAX_BROADCAST_BYTES = 32 * 2**20


class TableSize(NamedTuple):
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES


def measure_table(table: DataFrame) -> TableSize:
    """Return a table's row count and its size in bytes when serialized as JSON."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return TableSize(
        *table.agg(F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    )


def lookup_many(
    requests: DataFrame, table: DataFrame, slices: Slices, match_col: str = "found"
) -> DataFrame:
    """Left join `requests` to `table`, recording in `match_col` whether each request matched.

    `slices` defines the join key and spreads hot keys across tasks. The result keeps the slice
    column, so a subsequent `add_window_measures` on the same slices needs no extra shuffle.
    """
    replicated = slices.replicate(table).withColumn(match_col, F.lit(True))
    joined = (
        slices.assign(requests)
        .drop(IS_SPLIT_COLUMN)
        .join(replicated, [*slices.keys, SLICE_COLUMN], "left")
    )
    return joined.withColumn(match_col, F.isnotnull(match_col))


def enrich(
    rows: DataFrame, dimension: DataFrame, on: str, strict: bool = False
) -> DataFrame:
    """Left join a dimension table that is unique on the join key `on`.

    Unmatched rows get nulls, or fail the job if `strict`. The dimension is broadcast if its
    measured size is small enough. Otherwise both sides are shuffled, with hot keys salted.
    """
    if measure_table(dimension).fits_broadcast:
        enriched = rows.join(
            F.broadcast(dimension.withColumn("_found", F.lit(True))), on, "left"
        )
    else:
        salted = rows.withColumn("_salt", F.xxhash64(*rows.columns))
        slices = Slices.sample(salted, "_salt", key=on)
        enriched = lookup_many(salted, dimension, slices, "_found").drop(
            "_salt", SLICE_COLUMN
        )
    if strict:
        error_message = fill_template(f"no entry for {on} '{{{on}}}'")
        enriched = enriched.where(F.assert_true("_found", error_message).isNull())
    return enriched.drop("_found")
