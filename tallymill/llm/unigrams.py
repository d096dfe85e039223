"""Exact corpus token counts and unigram scoring with additive smoothing.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. Null text
is treated as empty. Tokens are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import GOLDEN_RATIO_64, RaggedArray, to_signed, word_hashes
from tallymill.llm.blocks import Columns, emit_rows, valid_text
from tallymill.llm.frames import settle, materialize_steps

END_TOKEN = GOLDEN_RATIO_64
# Maximum number of frequent tokens to broadcast. The rest are looked up with a join.
MAX_COMMON_TOKENS = 1_000_000


class UnigramCounts(NamedTuple):
    """`counts` has a (key, count) row for each of `n_distinct` tokens, summing to `n_tokens`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int


def tokens_of(texts: pa.Array) -> RaggedArray:
    words = word_hashes(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values, words.bounds[1:], END_TOKEN), words.sizes + 1
    )


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Select (text, doc_id, text_hash). The hash distinguishes texts with duplicate or null IDs."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select(valid_text(), F.col("doc_id").cast("bigint"), text_hash)


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Return (key, count) over all texts, pre-aggregating per block and task before the shuffle."""

    def count_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            yield np.unique(
                to_signed(extract_keys(block["text"]).values), return_counts=True
            )

    partial_counts = emit_rows(
        docs.select(valid_text()), "key bigint, count bigint", count_blocks
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def count_unigrams(docs: DataFrame) -> UnigramCounts:
    """Count tokens across all rows, including duplicates."""
    counts = settle(count_keys(docs, tokens_of), "unigrams")
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramCounts(counts, n_tokens or 0, n_distinct)


def score_unigrams(
    docs: DataFrame, unigrams: UnigramCounts, smoothing: float = 0.1
) -> DataFrame:
    """Return (doc_id, text_hash, n_tokens, n_known, unigram_score) for each row.

    The score is the sum of log10((count + `smoothing`) / total) over the row's tokens, where the
    total reserves probability mass for one unknown token. Frequent tokens would skew a join, so
    they are looked up map-side and only rare tokens are shuffled.
    """
    log_total = math.log10(unigrams.n_tokens + smoothing * (unigrams.n_distinct + 1))

    def compute_scores() -> DataFrame:
        partial = _score_frequent_tokens(docs, unigrams.counts, smoothing)
        partial = settle(
            partial.withColumn("row", F.monotonically_increasing_id()), "partial"
        )
        rare_scores = (
            partial.select("row", F.explode("rare").alias("key"))
            .join(unigrams.counts, "key")
            .groupBy("row")
            .agg(F.count("*"), F.sum(F.log10(F.col("count") + smoothing)))
            .toDF("row", "n_rare", "rare_sum")
        )
        n_tokens = F.col("n_tokens")
        n_known = F.col("n_common") + F.col("n_rare")
        unknown_sum = (n_tokens - n_known) * math.log10(smoothing)
        score = (
            F.col("common_sum") + F.col("rare_sum") + unknown_sum - n_tokens * log_total
        )
        return (
            partial.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_sum"])
            .withColumns({"n_known": n_known, "unigram_score": score})
            .select("doc_id", "text_hash", "n_tokens", "n_known", "unigram_score")
        )

    return materialize_steps(docs.sparkSession, "unigram-scores", compute_scores)


def _score_frequent_tokens(
    docs: DataFrame, counts: DataFrame, smoothing: float
) -> DataFrame:
    frequent = _select_frequent_tokens(counts).toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), np.log10(frequent["count"].to_numpy() + smoothing))
    )

    def score_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys = pd.Index(broadcast_lookup.value[0])
        log_counts = broadcast_lookup.value[1]
        for block in blocks:
            tokens = tokens_of(block["text"])
            indices = keys.get_indexer(to_signed(tokens.values))
            matched = tokens.holding(indices).where(indices >= 0)
            rare = tokens.where(indices < 0)
            sums = matched.holding(log_counts[matched.values]).sums()
            yield *block.columns[1:], tokens.sizes, matched.sizes, sums, rare.to_lists()

    schema = (
        "doc_id bigint, text_hash bigint, n_tokens bigint, n_common bigint, common_sum double,"
        " rare array<bigint>"
    )
    return emit_rows(select_texts_with_hash(docs), schema, score_blocks)


def _select_frequent_tokens(counts: DataFrame) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that keeps at most MAX_COMMON_TOKENS."""
    log2_bucket = F.floor(F.log2("count"))
    cumulative_tokens = 0
    for bucket, n_tokens in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        cumulative_tokens += n_tokens
        if cumulative_tokens > MAX_COMMON_TOKENS:
            return counts.where(log2_bucket > bucket)
    return counts
