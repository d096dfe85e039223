"""Approximate statistics over line tasks, using sampling or bounded-size sketches."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.paths import enclosing_folders, parent_folder
from tallymill.functions.text import line_tokens
from tallymill.functions.values import seeded_fraction
from tallymill.operators.vocabulary import explode_tokens
from tallymill.operators.word_counts import (
    count_words,
    distinct_line_counts,
    deduplicate_lines,
)
from tallymill.sources.sequences import create_metrics_row

MIN_SAMPLE_BUDGET_LINES = 2_000

# Even an empty line counts as one word, so a line's weight is its length plus about one short word.
_BASE_WEIGHT = 4
# Number of hash buckets per size class. Weights double from one class to the next, so there are
# at most 32 classes.
_N_BUCKETS = 1_024


def estimate_total_words(
    line_tasks: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return one row with the exact `n_lines`, the `sampled_lines` and the `estimated_words`.

    The sample is stratified by line length, with a budget of `fraction` of the distinct lines or
    MIN_SAMPLE_BUDGET_LINES, whichever is larger. The first pass uses only lengths to count distinct
    lines per hash bucket. Each size class then contributes its lowest buckets in full, so the
    sample size is known before counting words and is unaffected by duplicates. The second pass
    counts words in the sampled lines and scales the counts up by length within each class.
    """
    lines = line_tasks.withColumns(
        {
            "weight": F.length("line_text").cast("bigint") + _BASE_WEIGHT,
            "lot": F.floor(
                seeded_fraction(["file_path", "line_no"], seed) * _N_BUCKETS
            ),
        }
    ).withColumn("size_class", F.floor(F.log2("weight")).cast("int"))
    line_cols = ["file_path", "line_no", "size_class", "lot", "weight"]
    aggs = F.count("*").alias("n_lines"), F.sum("weight").alias("weight")
    bucket_stats = (
        lines.select(line_cols).distinct().groupBy("size_class", "lot").agg(*aggs)
    )
    buckets = bucket_stats.toArrow().to_pandas().sort_values(["size_class", "lot"])
    n_lines = int(buckets["n_lines"].sum())
    weights = buckets.groupby("size_class")["weight"].sum()

    max_buckets = _allocate_sample_buckets(
        buckets, max(MIN_SAMPLE_BUDGET_LINES, fraction * n_lines)
    )
    sampled = lines.where(F.col("lot") <= F.get(F.lit(max_buckets), "size_class"))
    counts = count_words(sampled).select(*line_cols, "n_words").distinct()
    strata = (
        counts.groupBy("size_class")
        .agg(*aggs, F.sum("n_words").alias("n_words"))
        .collect()
    )
    total_words = math.fsum(
        row.n_words * (weights[row.size_class] / row.weight) for row in strata
    )
    return create_metrics_row(
        line_tasks.sparkSession,
        n_lines=n_lines,
        sampled_lines=sum(row.n_lines for row in strata),
        estimated_words=round(total_words),
    )


def _allocate_sample_buckets(buckets: pd.DataFrame, budget: float) -> list[int]:
    """Return the highest sampled bucket for each of the 32 size classes, or -1 if there is none.

    Every class contributes its first bucket. More are added until the budget is exhausted, at a
    rate proportional to line length, so a small set of very long lines is sampled in full.
    """
    first_bucket = buckets.groupby("size_class")["lot"].transform("min")
    sort_key = (buckets["lot"] - first_bucket) / 2.0 ** buckets["size_class"]
    ordered = buckets.loc[sort_key.sort_values(kind="stable").index]
    selected = ordered[ordered["n_lines"].cumsum() <= budget]
    return (
        selected.groupby("size_class")["lot"]
        .max()
        .reindex(range(32), fill_value=-1)
        .tolist()
    )


def estimate_vocabulary(line_tasks: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact `n_tokens` and approximate `distinct_tokens` for each `folder`.

    Each folder's own lines feed a HyperLogLog sketch of 2**`precision` registers (a standard
    error of 0.8% by default), and the sketches are rolled up into ancestor folders. Duplicates
    don't affect a sketch, so only the counts are deduplicated and no text is shuffled.
    """
    lines = line_tasks.withColumn("parent", parent_folder(F.col("file_path")))
    sketches = (
        explode_tokens(lines)
        .groupBy("parent")
        .agg(F.hll_sketch_agg(F.xxhash64("token"), precision).alias("sketch"))
    )
    n_tokens = F.size(line_tokens(F.col("line_text"))).alias("n_tokens")
    counts = (
        line_tasks.select("file_path", "line_no", n_tokens)
        .distinct()
        .groupBy(parent_folder(F.col("file_path")).alias("parent"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return (
        sketches.unionByName(counts, allowMissingColumns=True)
        .withColumn("folder", F.explode(enclosing_folders(F.col("parent"))))
        .groupBy("folder")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_tokens"
            ),
        )
        .where(F.col("n_tokens") > 0)
    )


def estimate_line_quantiles(line_tasks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return each file's `n_lines` and its p50, p90, p99 and maximum words per line.

    A percentile's rank error is at most 1/`accuracy` of the file's line count.
    """
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "n_words", [percent / 100 for percent in percents], accuracy
    )
    quantile_cols = [
        quantiles[n].alias(f"p{percent}_words") for n, percent in enumerate(percents)
    ]
    return (
        distinct_line_counts(line_tasks)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            *quantile_cols,
            F.max("n_words").alias("max_words"),
        )
    )


def estimate_frequent_tokens(
    line_tasks: DataFrame, support: float = 0.001
) -> DataFrame:
    """Return each `token` with at least `support` of all N occurrences, and its `estimated_count`.

    A frequent-items sketch with 16/`support` counters has an error below 0.25 * `support` * N,
    regardless of vocabulary size. A threshold of 0.75 * `support` * N therefore returns every
    token that reaches `support`, and none below half of it.
    """
    n_counters = math.ceil(16 / support)
    n_candidates = math.ceil(2 / support)
    # Merge in two stages so that no single task receives every other task's sketch.
    partial_sketches = (
        explode_tokens(deduplicate_lines(line_tasks))
        .groupBy((F.spark_partition_id() % 64).alias("lane"))
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {n_counters})").alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
    )
    # Spark can't merge zero sketches. With a constant grouping key, empty input yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    top_tokens = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_candidates})"))
    return (
        merged.select("n_tokens", top_tokens.alias("token", "estimated_count"))
        .where(F.col("estimated_count") >= 0.75 * support * F.col("n_tokens"))
        .select("token", "estimated_count")
    )
