"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted and stored, so the filter grows with the corpus. It is
built in shards, one task per shard. Tokenization follows `unigrams`, so a null or empty text yields
only the end token. Duplicate rows are counted and scored once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import bloom
from tallymill.llm.arrays import RaggedArray, ngram_hashes
from tallymill.llm.blocks import BLOCK_BYTES, Columns, emit_rows, valid_text
from tallymill.llm.frames import settle
from tallymill.llm.unigrams import select_texts_with_hash, tokens_of

# Bytes of text per shard for each n-gram order, or about two million n-grams.
SHARD_TEXT_BYTES = 16 * 2**20
# Larger filters are not broadcast; the n-grams are shuffled to their shards instead.
MAX_BROADCAST_BYTES = 256 * 2**20
MAX_ORDER = 8

_SCORES_SCHEMA = "doc_id bigint, text_hash bigint, n_tokens bigint, score double"


class Smoothing(NamedTuple):
    """Jelinek-Mercer interpolation down to a unigram model with additive smoothing."""

    order: int
    context_weight: float
    added_count: float
    unigram_total: float

    def log_probabilities(self, levels: RaggedArray) -> np.ndarray:
        """Compute each text's log10 probability from the quantised counts of its n-grams."""
        counts = bloom.LEVEL_COUNTS[levels.values].reshape(-1, self.order).T
        tokens = RaggedArray(counts[0], levels.bounds // self.order)
        probability = (counts[0] + self.added_count) / self.unigram_total
        capped_counts = counts[0]
        for ngram_counts in counts[1:]:
            context_counts = np.roll(capped_counts, 1)
            context_counts[tokens.firsts] = counts[0][tokens.bounds[1:] - 1]
            # An n-gram can't be more frequent than its sub-grams, which rules out many false positives.
            capped_counts = np.minimum(
                ngram_counts, np.minimum(capped_counts, context_counts)
            )
            weight = self.context_weight * (context_counts > 0)
            probability = (
                weight * capped_counts / context_counts.clip(1)
                + (1 - weight) * probability
            )
        return tokens.holding(np.log10(probability.clip(max=1))).sums()


class LanguageModel(NamedTuple):
    """A fitted model. `shards` stores the filter's bits as (shard, words), `n_bytes` in total."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    context_weight: float = 0.3,
    added_count: float = 0.1,
) -> LanguageModel:
    """Fit on n-grams of up to `order` tokens. With empty input, every text has probability 1."""
    if not (1 <= order <= MAX_ORDER and 0 <= context_weight < 1 and added_count > 0):
        raise ValueError(
            "need order from 1 to 8, context_weight below 1 and added_count above 0"
        )
    texts = docs.select(valid_text())
    n_shards = order * _total_bytes(docs) // SHARD_TEXT_BYTES + 1
    schema = "shard bigint, words binary, n_bytes bigint, n_unigrams bigint, unigram_mass double"
    partial_counts = _count_by_shard(texts, order, n_shards).repartitionById(
        n_shards, "shard"
    )
    shards = settle(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, schema), "filter"
    )
    totals = shards.agg(
        F.sum("n_bytes"), F.sum("n_unigrams"), F.sum("unigram_mass")
    ).first()
    n_bytes, n_unigrams, mass = (total or 0 for total in totals)
    smoothing = Smoothing(
        order, context_weight, added_count, mass + added_count * (n_unigrams + 1)
    )
    return LanguageModel(shards.select("shard", "words"), n_shards, n_bytes, smoothing)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, text_hash, n_tokens, score) per row, where score is the log10 probability.

    The filter is broadcast if it fits in MAX_BROADCAST_BYTES. The scores are the same either way.
    """
    texts = select_texts_with_hash(docs)
    if model.n_bytes <= MAX_BROADCAST_BYTES:
        return _score_by_broadcast(texts, model)
    return _score_by_shuffle(texts, model)


def _total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per end token."""
    n_bytes, n_rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    return (n_bytes or 0) + n_rows


def _ngram_keys(texts: pa.Array, order: int) -> RaggedArray:
    """Return the keys of the n-grams ending at each token, shortest n-gram first.

    Unigram keys are even, and all other keys are odd.
    """
    tokens = tokens_of(texts)
    keys = [
        (hashes + n) << 1 | min(n, 1)
        for n, hashes in enumerate(ngram_hashes(tokens, order))
    ]
    return RaggedArray(np.stack(keys, axis=1).ravel(), tokens.bounds * order)


def _split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, RaggedArray]:
    """Group the sorted `keys` by shard, returning the non-empty shards' ids and their key tags."""
    shard_ids, sizes = np.unique(
        bloom.get_shard_ids(keys, n_shards), return_counts=True
    )
    return shard_ids, RaggedArray.of_sizes(bloom.get_key_tags(keys), sizes)


def _count_by_shard(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Pre-aggregate n-gram counts, emitting one packed row per batch and shard."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys, counts = np.unique(
                _ngram_keys(batch["text"], order).values, return_counts=True
            )
            shard_ids, tags = _split_by_shard(keys, n_shards)
            yield shard_ids, tags.to_binaries(), tags.holding(
                counts.astype(np.uint32)
            ).to_binaries()

    return emit_rows(texts, "shard int, tags binary, counts binary", count_ngrams)


def _build_shard(
    group: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard, merging counts incrementally so only its distinct tags stay in memory."""
    tags, counts = np.empty(0, np.uint32), np.empty(0)
    for batch in parts:
        batch_tags = RaggedArray.of_bytes(batch["tags"]).values.view(np.uint32)
        batch_counts = RaggedArray.of_bytes(batch["counts"]).values.view(np.uint32)
        tag_indices, tags = pd.factorize(np.concatenate([tags, batch_tags]))
        counts = np.bincount(tag_indices, np.concatenate([counts, batch_counts]))
    levels = bloom.quantise(counts)
    words = bloom.build_shard(tags, levels)
    unigram_levels = levels[tags % 2 == 0]
    shard = {
        "shard": group[0].as_py(),
        "words": words.tobytes(),
        "n_bytes": words.nbytes,
        "n_unigrams": len(unigram_levels),
        "unigram_mass": bloom.LEVEL_COUNTS[unigram_levels].sum(),
    }
    yield pa.RecordBatch.from_pylist([shard])


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        tuple(_collect_filter(model))
    )
    smoothing = model.smoothing

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = _ngram_keys(batch["text"], smoothing.order)
            unique_keys, inverse = np.unique(keys.values, return_inverse=True)
            levels = keys.holding(
                bloom.read_levels(RaggedArray(*broadcast_filter.value), unique_keys)[
                    inverse
                ]
            )
            yield _compute_scores(batch.columns[1:], levels, smoothing)

    return emit_rows(texts, _SCORES_SCHEMA, score_batches)


def _collect_filter(model: LanguageModel) -> RaggedArray:
    """Collect the filter to the driver one partition at a time. An empty shard is one zero word."""
    sizes = np.ones(model.n_shards, np.int64)
    for shard_id, n_bytes in model.shards.select("shard", F.length("words")).collect():
        sizes[shard_id] = n_bytes // 8
    bloom_filter = RaggedArray.of_sizes(np.zeros(sizes.sum(), np.uint64), sizes)
    shard_views = list(bloom_filter.rows())
    for shard_id, words in model.shards.toLocalIterator():
        shard_views[shard_id][:] = np.frombuffer(words, np.uint64)
    return bloom_filter


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each block's distinct keys to their shards to look up the levels."""
    smoothing = model.smoothing
    n_shards = model.n_shards

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_texts, block_id in zip(*batch.columns):
                keys = np.sort(
                    pd.unique(_ngram_keys(block_texts.values, smoothing.order).values)
                )
                shard_ids, tags = _split_by_shard(keys, n_shards)
                yield tags.to_binaries(), shard_ids, pa.repeat(block_id, len(shard_ids))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = _ngram_keys(block["texts"][0].values, smoothing.order)
        _, inverse = np.unique(keys.values, return_inverse=True)
        levels = RaggedArray.of_bytes(
            responses.sort_by("shard")["levels"].combine_chunks()
        ).values
        id_columns = [block[name][0].values for name in ("ids", "hashes")]
        columns = _compute_scores(id_columns, keys.holding(levels[inverse]), smoothing)
        return pa.table(
            list(columns), names=["doc_id", "text_hash", "n_tokens", "score"]
        )

    blocks = emit_rows(
        texts,
        "texts array<string>, ids array<bigint>, hashes array<bigint>",
        pack_blocks,
    )
    blocks = settle(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    schema = "payload binary, shard int, block bigint"
    requests = emit_rows(blocks.select("texts", "block"), schema, build_requests)
    n_salts = (
        smoothing.order * blocks.count() * BLOCK_BYTES // (n_shards * SHARD_TEXT_BYTES)
    )
    responses = settle(_probe_shards(requests, model, max(1, n_salts)), "levels")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _probe_shards(requests: DataFrame, model: LanguageModel, n_salts: int) -> DataFrame:
    """Look up levels. Each task loads one shard, then streams one salt bucket of its requests."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        words = np.zeros(1, np.uint64)
        for batch in batches:
            if not batch["block"][0].is_valid:
                words = np.frombuffer(batch["payload"][0].as_py(), np.uint64)
                batch = batch[1:]
            tag_bytes = RaggedArray.of_bytes(batch["payload"])
            shard = RaggedArray.of_sizes(words, [len(words)])
            levels = bloom.read_levels(
                shard, tag_bytes.values.view(np.uint32).astype(np.uint64)
            )
            yield batch["block"], batch["shard"], RaggedArray(
                levels, tag_bytes.bounds // 4
            ).to_binaries()

    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("lane")
    shards = model.shards.select(F.col("words").alias("payload"), "shard", all_salts)
    salt = F.pmod(F.xxhash64("block"), F.lit(n_salts))
    salted = requests.withColumn("lane", salt).unionByName(
        shards, allowMissingColumns=True
    )
    partition_id = (F.col("shard") * n_salts + F.col("lane")).cast("int")
    partitioned = salted.repartitionById(
        model.n_shards * n_salts, partition_id
    ).sortWithinPartitions("block")
    return emit_rows(partitioned, "block bigint, shard int, levels binary", probe)


def _compute_scores(
    id_columns: Columns, levels: RaggedArray, smoothing: Smoothing
) -> Columns:
    return (
        *id_columns,
        levels.sizes // smoothing.order,
        smoothing.log_probabilities(levels),
    )
