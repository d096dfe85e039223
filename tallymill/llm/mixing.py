"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. An entry's virtual finish time
is its queue's cumulative word count, including the entry, divided by the source's target. The mix
is all entries sorted by finish time and truncated at the budget, so any contiguous range contains
the sources in roughly their target proportions.

A null source is treated like any other. A null or wordless text has size 0 and is never selected.
Rows are deduplicated on `doc_id`, `source` and `text`, and ids may be null. Ties are broken by a
digest of those columns, so the result is deterministic. Empty input gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import WORD_PATTERN
from tallymill.llm.frames import (
    broadcast_if_small,
    row_digest,
    settle,
    materialize_steps,
    unique_column_name,
)
from tallymill.operators.running import RunningSum, assign_ids, add_window_measures
from tallymill.operators.slicing import Slices

_KEY_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing `docs`, computed without shuffling the text column.

    `sizes` has one row per document, `targets` one per source, and `schedule` one per occurrence
    of a document in the mix.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed rows in order, with their 0-based `epoch` and `word_offset` in the mix."""
        join_key = unique_column_name(self.docs, "document")
        docs = self.docs.withColumn(join_key, row_digest(*_KEY_COLUMNS)).drop(
            "epoch", "word_offset"
        )
        if not self.sizes.where(F.col("n_rows") > 1).isEmpty():
            docs = docs.dropDuplicates([join_key])
        schedule = self.schedule.select(
            F.col("document").alias(join_key), "epoch", "word_offset"
        )
        return (
            docs.join(broadcast_if_small(schedule), join_key)
            .drop(join_key)
            .orderBy("word_offset")
        )

    def report(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) per document, selected or not."""
        selected_words = self.schedule.groupBy("document").agg(
            F.sum("size").alias("taken")
        )
        return (
            _join_by_source(self.sizes, self.targets)
            .join(selected_words, "document", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` words (default: the total in `docs`) by `weights` (source, weight).

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    by weight. Sources without a positive weight are excluded. Documents are never split, and the
    mix ends with the last one that fits the budget.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be at least 1, and budget can't be negative")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    word_counts = docs.select(
        row_digest(*_KEY_COLUMNS).alias("document"),
        "doc_id",
        "source",
        n_words.alias("size"),
    )
    sizes = settle(
        word_counts.groupBy(word_counts.columns).agg(F.count("*").alias("n_rows")),
        "sizes",
    )
    targets = settle(_allocate_targets(sizes, weights, budget, max_epochs), "targets")
    if budget is None:
        budget = targets.agg(F.sum("source_size")).first()[0] or 0
    schedule = materialize_steps(
        docs.sparkSession,
        "schedule",
        lambda: _build_schedule(sizes, targets, budget, seed),
    )
    return MixPlan(docs, sizes, targets, schedule)


def round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(
        F.isnull("source").cast("int").alias("is_null"), "source"
    ).distinct()
    sources = settle(sources, "sources")
    indexed_sources = assign_ids(
        sources, Slices.sample(sources, "is_null", "source"), "place"
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return indexed_sources.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return (source, source_size, target), allocating the budget by weighted water-filling."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    weights = (
        weights.where(weight > 0).groupBy("source").agg(F.max(weight).alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_by_source(sources, weights).withColumn(
        "weight", weight.cast("double")
    )
    sources = settle(sources.fillna({"weight": 0.0}), "sources")

    total_budget = F.sum("source_size") if budget is None else F.lit(budget)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining = total_budget - F.sum(F.when(is_capped, cap).otherwise(0))
        candidate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if candidate is None or candidate <= words_per_weight:
            break
        words_per_weight = candidate
    return sources.select(
        "source", "source_size", F.least(cap, weight * words_per_weight).alias("target")
    )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, seed: int
) -> DataFrame:
    """Build the schedule with range-partitioned running sums, so no source has to fit in one task."""
    size = F.col("size")
    last_epoch = F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    entries = (
        _join_by_source(sizes, targets)
        .where((size > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "draw", F.md5(F.concat_ws(":", F.lit(seed), "epoch", F.hex("document")))
        )
    )
    entries = settle(entries.drop("doc_id", "n_rows", "source_size"), "entries")
    queue_slices = Slices.sample(entries, "epoch", "draw", key="source")
    finish_times = add_window_measures(
        entries, queue_slices, served=RunningSum(size)
    ).select(
        "document",
        "epoch",
        "size",
        "draw",
        (F.col("served") / F.col("target")).alias("finish"),
    )
    finish_times = settle(finish_times, "timed")
    return (
        add_window_measures(
            finish_times,
            Slices.sample(finish_times, "finish", "draw"),
            mixed=RunningSum(size),
        )
        .where(F.col("mixed") <= budget)
        .select(
            "document", "epoch", "size", (F.col("mixed") - size).alias("word_offset")
        )
    )


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(per_source.withColumnRenamed("source", "same_source"))
    join_condition = F.col("source").eqNullSafe(F.col("same_source"))
    return df.join(lookup, join_condition, "left").drop("same_source")
