"""Range-partition the large groups of an ordered table into slices of similar size.

A window or join on a key sends all of that key's rows to one task, and an unpartitioned window
sends the whole table. Partitioning by (key, slice) instead keeps every task's input small,
regardless of skew in the key or sort columns.

Slice boundaries come from a sample of bounded size. Only groups that fill at least one slice are
split. Boundaries affect how work is distributed but never the result, so they may be sampled from
any cheaper table with a similar distribution of key and sort values.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tallymill.operators.projection import compute_once

# Internal columns added to sliced rows.
SLICE_COLUMN = "_slice"
IS_SPLIT_COLUMN = "_is_cut"

SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 1_000
TARGET_SLICE_ROWS = 2_000_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for a table grouped by `keys` and sorted by `order` within each group.

    `keys` holds one column, or none for a single group. All key and sort columns must be integers
    or strings. Nulls sort first, and a null key forms its own group. `n_rows` is the row count of
    the table that was sampled.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[dict, ...]
    cut_type: StructType
    n_rows: int

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        *order: str,
        key: str | None = None,
        n_rows: int | None = None,
    ) -> Slices:
        """Sample slice boundaries from `rows`. Pass `n_rows`, or a bound on it, to skip a count."""
        keys = () if key is None else (key,)
        sort_keys = rows.select(*keys, *order)
        n_rows = sort_keys.count() if n_rows is None else n_rows
        n_slices = _slice_count(rows, n_rows)
        boundaries = (
            _sample_boundaries(sort_keys, keys, n_slices, n_rows)
            if n_slices > 1
            else []
        )
        return cls(keys, order, tuple(boundaries), sort_keys.schema, n_rows)

    @cached_property
    def is_cut(self) -> Column:
        """Whether a row's group is split into slices. Never null."""
        if not self.keys:
            return F.lit(True)
        key = F.col(self.keys[0])
        hot_keys = self._numbers_by_key
        is_hot_key = key.isNotNull() & key.isin(
            [value for value in hot_keys if value is not None]
        )
        return is_hot_key | key.isNull() if None in hot_keys else is_hot_key

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id: the number of boundaries up to it, or 0 in an unsplit group.

        Uses a binary search with one projection per level, which Spark compiles. Rows from
        `distinct` or an earlier `assign` keep their existing SLICE_COLUMN and partitioning.
        """
        if SLICE_COLUMN in rows.columns:
            return rows
        sort_key = F.when(self.is_cut, F.struct(*self.keys, *self.order))
        search_state = rows.withColumns({"_position": sort_key, "_node": F.lit(0)})
        node = F.col("_node")
        sort_key = F.col("_position")
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = _struct_array_literal(
                self.cuts[2**level - 1 :: 2 ** (level + 1)], self.cut_type
            )
            branch = F.when(sort_key >= F.get(pivots, node), 1).otherwise(0)
            search_state = search_state.withColumn(
                "_node", F.shiftleft(node, 1).bitwiseOR(branch)
            )
        return compute_once(search_state, **{SLICE_COLUMN: node}).drop(
            "_position", "_node"
        )

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Assign slices and repartition by (key, slice), up to about TARGET_SLICE_ROWS per task."""
        n_partitions = math.ceil(self.n_rows / TARGET_SLICE_ROWS)
        partition_args = (
            [n_partitions] if n_partitions > _shuffle_partitions(rows) else []
        )
        return self.assign(rows).repartition(*partition_args, *self.keys, SLICE_COLUMN)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Assign slices and deduplicate the rows.

        Duplicates share a slice, so they are normally dropped in the same shuffle that a downstream
        window or join uses. If duplicates of one row fill entire slices, they are first dropped
        map-side, at the cost of a second shuffle.
        """
        if any(
            boundary == next_boundary for boundary, next_boundary in pairwise(self.cuts)
        ):
            return self.shuffle(rows.distinct())
        return compute_once(
            self.shuffle(rows), **{IS_SPLIT_COLUMN: F.col(SLICE_COLUMN) > 0}
        ).distinct()

    def large_groups(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the split groups. After `distinct`, this reuses its shuffle output."""
        return rows.where(
            F.col(IS_SPLIT_COLUMN) if IS_SPLIT_COLUMN in rows.columns else self.is_cut
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key. `table` must be unique on the key."""
        (key,) = self.keys
        entry_type = StructType([self.cut_type[key]]).add(
            SLICE_COLUMN, ArrayType(IntegerType())
        )
        entries = [
            {key: value, SLICE_COLUMN: slice_ids}
            for value, slice_ids in self._numbers_by_key.items()
        ]
        matches = F.filter(
            _struct_array_literal(entries, entry_type),
            lambda e: e[key].eqNullSafe(F.col(key)),
        )
        slice_ids = F.when(self.is_cut, matches[0][SLICE_COLUMN]).otherwise(
            F.array(F.lit(0))
        )
        return table.withColumn(SLICE_COLUMN, F.explode(slice_ids))

    @cached_property
    def _numbers_by_key(self) -> dict[object, list[int]]:
        slice_ids_by_key = {}
        for slice_id, boundary in enumerate(self.cuts, start=1):
            slice_ids_by_key.setdefault(boundary.get(self.keys[0]), []).append(slice_id)
        return slice_ids_by_key


def _struct_array_literal(structs: Sequence[dict], struct_type: StructType) -> Column:
    return F.from_json(F.lit(json.dumps(structs)), ArrayType(struct_type))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slice_count(rows: DataFrame, n_rows: int) -> int:
    n_partitions = _shuffle_partitions(rows)
    target_slices = max(
        SLICES_PER_PARTITION * n_partitions, math.ceil(n_rows / TARGET_SLICE_ROWS)
    )
    return min(target_slices, MAX_SLICES, n_rows // MIN_SLICE_ROWS)


def _sample_boundaries(
    sort_keys: DataFrame, keys: Sequence[str], n_slices: int, n_rows: int
) -> list[dict]:
    """Sort a sample and take a boundary from each full single-group run of SAMPLES_PER_SLICE."""
    sample = sort_keys.sample(min(SAMPLES_PER_SLICE * n_slices / n_rows, 1.0), seed=0)
    # A top-k collects the sample in one job instead of two. The limit is never hit in practice.
    bounded_sample = sample.orderBy(*sample.columns).limit(
        2 * SAMPLES_PER_SLICE * n_slices + 100
    )
    sorted_sample = bounded_sample.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("points")
    )

    def is_boundary(point: Column, index: Column) -> Column:
        run_start = F.get("points", index - (SAMPLES_PER_SLICE - 1))
        is_run_end = index % SAMPLES_PER_SLICE == SAMPLES_PER_SLICE - 1
        return (
            is_run_end & point[keys[0]].eqNullSafe(run_start[keys[0]])
            if keys
            else is_run_end
        )

    points = json.loads(
        sorted_sample.select(F.to_json(F.filter("points", is_boundary))).first()[0]
    )

    # Add a boundary before each group's first row so that no two groups share a slice id.
    boundaries = []
    for group_key, group_points in groupby(
        points, lambda point: {name: point.get(name) for name in keys}
    ):
        boundaries += [group_key, *group_points]
    return boundaries
