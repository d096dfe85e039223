"""Lookups and batch updates on tables with a unique key. Each update returns a new DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.running import assign_ids
from tallymill.operators.slicing import Slices


def list_records(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` from every record, without deduplicating the result."""
    return table.select(*columns)


def filter_equal(table: DataFrame, column: str, value: object) -> DataFrame:
    """Return the records where `column` equals `value`. The filter is pushed down to the scan."""
    return table.where(F.col(column) == F.lit(value))


def get_by_key(table: DataFrame, key: str, value: object) -> DataFrame:
    """Return the record with the given key, or an empty DataFrame if there is none."""
    return filter_equal(table, key, value)


def next_free_id(table: DataFrame, key: str) -> int:
    """Return the table's maximum id plus one, or 0 if the table is empty."""
    max_id_row = table.select(key).orderBy(F.desc(key)).first()
    return 0 if max_id_row is None else max_id_row[0] + 1


def assign_new_record_ids(
    table: DataFrame,
    new_records: DataFrame,
    key: str,
    order_by: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Deduplicate `new_records` and number them in `order_by` order from the next free id."""
    slices = Slices.sample(new_records, order_by, n_rows=n_rows)
    return assign_ids(
        slices.distinct(new_records), slices, key, start=next_free_id(table, key)
    )


def insert_records(
    table: DataFrame, new_records: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Append `new_records` with generated ids. `order_by` is null for existing records."""
    with_ids = assign_new_record_ids(table, new_records, key, order_by)
    return table.unionByName(with_ids, allowMissingColumns=True)


def add_quantity(
    table: DataFrame, deltas: DataFrame, key: str, column: str
) -> DataFrame:
    """Add each key's signed deltas to its `column`. Deltas for unknown keys are ignored."""
    net_deltas = deltas.groupBy(key).agg(F.sum(column).alias("_change"))
    new_value = F.col(column) + F.coalesce("_change", F.lit(0))
    return (
        table.join(net_deltas, key, "left")
        .withColumn(column, new_value)
        .select(table.columns)
    )


def latest_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the row with the greatest `order_by` for each key. Nulls sort lowest.

    Partial aggregation keeps one row per key in each task before the shuffle, which avoids skew
    from hot keys.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    latest = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(df.columns)


def upsert(table: DataFrame, updates: DataFrame, key: str, order_by: str) -> DataFrame:
    """Insert or replace whole records, keeping the latest update per key by `order_by`."""
    versions = table.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(versions, key, order_by).select(table.columns)


def delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Delete the records matching `keys`. Unknown, duplicate and null keys are ignored."""
    return table.join(keys.select(key).distinct(), key, "left_anti")
