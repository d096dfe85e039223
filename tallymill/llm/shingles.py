"""Build frequency-ordered shingle sets and prefix-filter postings for the Jaccard join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    RaggedArray,
    mix64,
    ngram_hashes,
    to_signed,
    word_hashes,
)
from tallymill.llm.blocks import Columns, emit_rows, valid_text
from tallymill.llm.frames import settle

# Suffix shingles are hashed into 64 buckets per field. Each bit is the parity of a bucket's size.
PARITY_FIELDS = ("parity_0", "parity_1", "parity_2", "parity_3")


def shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return (doc_id, digest, size, shingles) for each text's distinct `width`-word shingle hashes.

    `digest` and `size` describe the full set. `shingles` holds only the hashes in the lowest
    `sample_fraction` of the hash range, so sampling is consistent across texts.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = word_hashes(batch["text"])
            is_complete = words.places() >= words.per_value(
                np.minimum(words.sizes, width) - 1
            )
            sets = (
                words.holding(ngram_hashes(words, width)[-1])
                .where(is_complete)
                .distinct()
            )
            digests = [hashlib.sha256(row).digest()[:16] for row in sets.rows()]
            sampled = sets.where(sets.values <= max_hash)
            yield batch["doc_id"], digests, sets.sizes, sampled.to_lists()

    schema = "doc_id bigint, digest binary, size bigint, shingles array<bigint>"
    return emit_rows(docs.select(valid_text(), "doc_id"), schema, process_batches)


def count_unshared(sets: DataFrame) -> DataFrame:
    """Return (doc_id, n_unshared), the number of sampled shingles unique to each set.

    Sets with no such shingles are omitted.
    """
    return (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("frequency"))
        .where(F.col("frequency") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_unshared"))
    )


def order_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Return (doc_id, size, shared), with each set's shared shingles sorted by ascending frequency.

    Shingles unique to one set would sort first. They can never match, so only their count is kept,
    as the difference between `size` and the length of `shared`.
    """
    exploded = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = settle(frequencies.where(F.col("frequency") > 1), "frequencies")
    ordered = F.sort_array(F.collect_set(F.struct("frequency", "shingle")))["shingle"]
    return (
        exploded.join(shared, "shingle")
        .groupBy("doc_id", "size")
        .agg(ordered.alias("shared"))
    )


def prefix_postings(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a (shingle, entry) posting for each shared shingle in a set's prefix.

    If two sets meet the threshold, their first common shingle is in both prefixes. An entry
    holds the shingle's `position`, the set's `doc_id` and `size`, and the PARITY_FIELDS of the
    suffix that follows the shingle.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shared = RaggedArray.of_lists(batch["shared"])
            size = shared.per_value(batch["size"].to_numpy())
            remaining = shared.per_value(shared.sizes) - shared.places()
            idx = np.flatnonzero(
                remaining * threshold.denominator >= size * threshold.numerator
            )
            doc_id = shared.per_value(batch["doc_id"].to_numpy())
            parities = _parities_between(shared.values, idx, idx + remaining[idx] - 1)
            yield shared.values[idx], (size - remaining)[idx], doc_id[idx], size[
                idx
            ], *parities

    fields = ("position", "doc_id", "size", *PARITY_FIELDS)
    schema = ", ".join(f"{name} bigint" for name in ("shingle", *fields))
    postings = emit_rows(
        ordered_sets.select("shared", "doc_id", "size"), schema, process_batches
    )
    return postings.select("shingle", F.struct(*fields).alias("entry"))


def _parities_between(
    shingles: np.ndarray, start_exclusive: np.ndarray, end_inclusive: np.ndarray
) -> Iterator[np.ndarray]:
    bucket = mix64(shingles.view(np.uint64)) % (64 * len(PARITY_FIELDS))
    bitmask = np.uint64(1) << (bucket & 63)
    for field in range(len(PARITY_FIELDS)):
        prefix_xor = np.bitwise_xor.accumulate(bitmask * (bucket >> 6 == field))
        yield to_signed(prefix_xor[end_inclusive] ^ prefix_xor[start_exclusive])
