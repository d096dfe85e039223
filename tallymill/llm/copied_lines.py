"""Distinguish lines repeated across near-duplicate documents from lines shared by unrelated ones.

Each line has up to two originals: the longest and the most frequently duplicated document that
contain it. Other documents with the line are compared only with these originals, using word
shingles, so the cost is linear in the size of a duplicate group. Regardless of length, a document
is a copy if an original contains nearly all of it, or if its infrequent lines are edits of the
original's lines. A page that only shares the original's template meets neither condition.

Documents are identified by a digest of ID and text, so IDs may be null, duplicate rows count as
one document, and ties between originals are broken deterministically by the greater digest. The
source, null or not, is ignored. Texts are compared in full. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import RaggedArray, mix64, ngram_hashes, word_hashes
from tallymill.llm.blocks import ROW_BYTES, Columns, emit_rows, valid_text
from tallymill.llm.frames import broadcast_if_small, join_spread, row_digest, settle

SHINGLE_WIDTH = 3
# A text is an excerpt or near-duplicate if the original has at least this fraction of its shingles.
MIN_CONTAINED_SHARE = 0.8
# Minimum shingle containment for lines to count as edits. Allows a third of the words to be new.
MIN_EDITED_SHARE = 0.25
# Documents compared with the same original are salted into buckets of about this many bytes.
LANE_BYTES = 2**22

_ORIGINAL_COLUMNS = ("longest", "commonest")


def exclude_copied_occurrences(
    occurrences_df: DataFrame, texts: DataFrame
) -> DataFrame:
    """Drop line occurrences (document, line_hash, ...) found in copies of that line's originals.

    `texts` holds each `document`, its full text (`whole`) and its text without these lines (`rest`).
    """
    shingles_df = settle(_shingle_sets(texts), "shingles")
    originals_df = settle(_select_originals(occurrences_df, shingles_df), "originals")
    joined_df = settle(join_spread(occurrences_df, originals_df, "line_hash"), "traced")

    is_longest = F.col("document") == F.col("longest")
    pairs_df = (
        joined_df.where(~is_longest)
        .select("document", F.explode(F.array(*_ORIGINAL_COLUMNS)).alias("original"))
        .where(F.col("document") != F.col("original"))
    )
    copies_df = broadcast_if_small(
        settle(
            _find_copy_pairs(settle(pairs_df.distinct(), "pairs"), shingles_df),
            "copies",
        )
    )
    remaining_df = joined_df.where(~is_longest)
    for original_col in _ORIGINAL_COLUMNS:
        remaining_df = remaining_df.join(
            copies_df.toDF("document", original_col),
            ["document", original_col],
            "left_anti",
        )
    return settle(
        joined_df.where(is_longest).unionByName(remaining_df).drop(*_ORIGINAL_COLUMNS),
        "outside",
    )


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """Compute each document's 32-bit shingle hashes. The lowest bit flags those also in `rest`."""

    def shingle_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            all_shingles = _shingles(block["whole"])
            rest_shingles = _shingles(block["rest"])
            in_rest = np.concatenate(
                list(map(_isin_sorted, all_shingles.rows(), rest_shingles.rows()))
            )
            flagged_shingles = all_shingles.holding(all_shingles.values | in_rest)
            yield block["document"], block[
                "digest"
            ], all_shingles.sizes, flagged_shingles.to_binaries()

    digest = row_digest("whole").alias("digest")
    texts = texts.select(valid_text("whole"), valid_text("rest"), "document", digest)
    return emit_rows(
        texts,
        "document binary, digest binary, size bigint, shingles binary",
        shingle_blocks,
    )


def _select_originals(occurrences_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    distinct_texts_df = shingles_df.groupBy("digest", "size").agg(
        F.count_distinct("document").alias("n_copies"),
        F.max("document").alias("document"),
    )
    return (
        occurrences_df.join(distinct_texts_df, "document")
        .groupBy("line_hash")
        .agg(
            F.max(F.struct("size", "document"))["document"].alias("longest"),
            F.max(F.struct("n_copies", "size", "document"))["document"].alias(
                "commonest"
            ),
        )
    )


def _find_copy_pairs(pairs_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return pairs whose document is a copy. Originals are replicated per bucket, not per pair."""
    n_buckets = F.ceil(F.sum(4 * F.col("size") + ROW_BYTES) / LANE_BYTES).alias(
        "n_lanes"
    )
    pair_shingles_df = shingles_df.join(broadcast_if_small(pairs_df), "document")
    bucket_counts_df = broadcast_if_small(
        settle(pair_shingles_df.groupBy("original").agg(n_buckets), "lanes")
    )
    candidates_df = pair_shingles_df.join(bucket_counts_df, "original").select(
        "original",
        F.pmod(F.xxhash64("document"), "n_lanes").alias("lane"),
        "shingles",
        "document",
    )
    originals_df = (
        shingles_df.select(
            F.col("document").alias("original"), F.col("shingles").alias("known")
        )
        .join(bucket_counts_df, "original")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)))
    )
    cogrouped = candidates_df.groupBy("original", "lane").cogroup(
        originals_df.groupBy("original", "lane")
    )
    return cogrouped.applyInArrow(_filter_copies, "document binary, original binary")


def _filter_copies(members: pa.Table, original: pa.Table) -> pa.Table:
    packed = RaggedArray.of_bytes(members["shingles"].combine_chunks())
    shingles = RaggedArray(packed.values.view(np.int32), packed.bounds // 4)
    original_shingles = np.frombuffer(original["known"][0].as_buffer(), np.int32)
    is_shared = _isin_sorted(shingles.values >> 1, original_shingles >> 1).astype(int)
    in_rest = shingles.values & 1
    n_shared, n_rest, n_shared_rest = (
        shingles.holding(flags).sums()
        for flags in (is_shared, in_rest, is_shared & in_rest)
    )
    # If `rest` is empty, apply the edit threshold to the full text.
    min_shared = (
        np.where(n_rest > 0, MIN_CONTAINED_SHARE, MIN_EDITED_SHARE) * shingles.sizes
    )
    is_edit = (n_rest > 0) & (n_shared_rest >= MIN_EDITED_SHARE * n_rest)
    return members.select(["document", "original"]).filter(
        (n_shared >= min_shared) | is_edit
    )


def _shingles(texts: pa.Array) -> RaggedArray:
    words = word_hashes(texts)
    hashes = mix64(ngram_hashes(words, SHINGLE_WIDTH)[-1]).astype(np.int32)
    return words.holding(hashes & ~1).distinct()


def _isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values
