"""Running totals, forward fills and row numbers over groups of any size.

Each slice of a group (see `slicing`) is evaluated with a regular window, then adjusted using one
summary row per slice to account for the group's other slices. The rows are shuffled once, and
the summaries are partially aggregated before their shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.operators.slicing import IS_SPLIT_COLUMN, SLICE_COLUMN, Slices


class WindowMeasure(Protocol):
    """A window calculation that can be evaluated per slice and merged across slice boundaries."""

    def in_slice(self, rows: WindowSpec) -> Column:
        """Compute a row's local value, treating its slice as the whole group."""

    def summarize(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that the other slices need."""

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's summaries."""

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the results of `in_slice` and `from_other_slices` into the final value."""


@dataclass(frozen=True)
class RunningSum:
    """The group's cumulative sum of `value`, including the current row. Nulls count as 0."""

    value: Column

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.coalesce(F.sum(self.value).over(_cumulative_frame(rows, 0)), F.lit(0))

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(window, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return local + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class LastNonNull:
    """The group's last non-null `value` so far. `earlier_only` excludes the current row."""

    value: Column
    earlier_only: bool = False

    def in_slice(self, rows: WindowSpec) -> Column:
        frame = _cumulative_frame(rows, -1 if self.earlier_only else 0)
        return F.last(self.value, ignorenulls=True).over(frame)

    def summarize(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(_cumulative_frame(window, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


@dataclass(frozen=True)
class Lead:
    """The `value` of the group's next row. Only the group's first row may have a null `value`."""

    value: Column

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.lead(self.value).over(rows)

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.lead(summary).over(window)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


@dataclass(frozen=True)
class SuffixMin:
    """The minimum non-null `value` from the current row to the end of the group.

    `position` is the first sort column. It must be unique wherever `value` is not null.
    """

    value: Column
    position: str

    def in_slice(self, rows: WindowSpec) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the order instead.
        return F.min(self.value).over(
            _cumulative_frame(rows.orderBy(F.desc(self.position)), 0)
        )

    def summarize(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.min(summary).over(
            _cumulative_frame(window.orderBy(F.desc(SLICE_COLUMN)), -1)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.least(local, carry)


@dataclass(frozen=True)
class GroupAggregate:
    """An aggregate of `value` over the whole group. `aggregate` is `F.sum`, `F.min` or `F.max`."""

    aggregate: Callable[[Column], Column]
    value: Column

    def in_slice(self, rows: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            _cumulative_frame(rows, Window.unboundedFollowing)
        )

    def summarize(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(carry, local)


def add_window_measures(
    rows: DataFrame, slices: Slices, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure. The sort key must be unique within each group."""
    sliced = slices.assign(rows)
    slice_window = Window.partitionBy(*slices.keys, SLICE_COLUMN).orderBy(*slices.order)
    shuffled = rows if SLICE_COLUMN in rows.columns else slices.shuffle(rows)
    result = shuffled.withColumns(
        {name: m.in_slice(slice_window) for name, m in measures.items()}
    )
    if not slices.cuts:
        return result.drop(SLICE_COLUMN, IS_SPLIT_COLUMN)

    sort_key = F.struct(*slices.order)
    summaries = (
        slices.large_groups(sliced)
        .groupBy(*slices.keys, SLICE_COLUMN)
        .agg(*(m.summarize(sort_key).alias(name) for name, m in measures.items()))
    )
    # There is one summary per boundary, so `slicing.MAX_SLICES` bounds this window and the
    # broadcast. Without a key, all summaries form one partition. Partitioning by an always-true
    # condition suppresses Spark's warning about unpartitioned windows.
    partition_keys = slices.keys or (F.col(SLICE_COLUMN) >= 0,)
    summary_window = Window.partitionBy(*partition_keys).orderBy(SLICE_COLUMN)
    carry_names = {name: f"_others_{name}" for name in measures}
    carry_values = summaries.select(
        SLICE_COLUMN,
        *(
            m.from_other_slices(F.col(n), summary_window).alias(carry_names[n])
            for n, m in measures.items()
        ),
    )
    return (
        result.join(F.broadcast(carry_values), SLICE_COLUMN, "left")
        .withColumns(
            {n: m.combine(F.col(n), F.col(carry_names[n])) for n, m in measures.items()}
        )
        .drop(SLICE_COLUMN, IS_SPLIT_COLUMN, *carry_names.values())
    )


def assign_ids(
    rows: DataFrame, slices: Slices, id_column: str, start: int = 0
) -> DataFrame:
    """Assign consecutive ids to each group's rows in sort order, beginning at `start`."""
    numbered = add_window_measures(rows, slices, **{id_column: RunningSum(F.lit(1))})
    return numbered.withColumn(id_column, F.col(id_column) - 1 + start)


def sort_desc(rows: DataFrame, column: str, ties_by: str | None = None) -> DataFrame:
    """Add `sort_no`, each row's 0-based rank by `column` descending.

    Strings compare by code point. Ties are broken by the integer column `ties_by`, ascending,
    which is required unless `column` is unique.
    """
    tiebreaker = F.lit(0) if ties_by is None else F.bitwise_not(ties_by)
    with_tiebreaker = rows.withColumn("_tie", tiebreaker)
    slices = Slices.sample(with_tiebreaker, column, "_tie")
    ranked_asc = assign_ids(with_tiebreaker, slices, "_place", start=1)
    return ranked_asc.select(
        (slices.n_rows - F.col("_place")).alias("sort_no"), *rows.columns
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
