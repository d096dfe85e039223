"""Tests for the array kernels and the batching of their input into blocks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import blocks
from tallymill.llm.arrays import RaggedArray, ngram_hashes, word_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_words,
)

TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n\x1c", max_size=40), max_size=8)


def assert_one_to_one(values, hashes):
    assert (
        len(set(zip(values, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


@settings(max_examples=200)
@given(TEXTS)
def test_ngrams_map_one_to_one_to_hashes(texts):
    texts = texts + EDGE_CASE_TEXTS
    hashed_words = word_hashes(pa.array(["sliced off", *texts])[1:])
    tokenized_texts = list(map(lower_words, texts))
    assert hashed_words.sizes.tolist() == list(map(len, tokenized_texts))
    for order, hashes in enumerate(ngram_hashes(hashed_words, 3), start=1):
        ngrams = [
            tuple(row[: end + 1][-order:])
            for row in tokenized_texts
            for end in range(len(row))
        ]
        assert_one_to_one(ngrams, hashes.tolist())


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * index + "b" + "a" * (99 - index) for index in range(100)]
    variants += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a", "a\x00"]
    assert_one_to_one(variants, word_hashes(pa.array(variants)).values.tolist())


def test_ragged_array_preserves_empty_row_positions():
    rows = RaggedArray.of_lists(pa.array([[], [3, 1, 3], None, [3], []]))
    assert rows.sums().tolist() == [0, 7, 0, 3, 0]
    assert rows.distinct().to_lists().to_pylist() == [[], [1, 3], [], [3], []]
    assert rows.take(np.array([3, 0, 1])).to_lists().to_pylist() == [[3], [], [3, 1, 3]]


def test_block_size_is_bounded_without_splitting_texts(spark, monkeypatch):
    def compute_sizes(text_blocks):
        for block in text_blocks:
            sizes = RaggedArray.of_bytes(block).sizes
            yield sizes, np.full(len(sizes), sizes[:-1].sum())

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4_000)
    texts = ["a" * 900] * 20 + ["b" * 50_000, None] + ["a" * 900] * 20
    schema = "size bigint, before_last bigint"
    sizes_df = blocks.add_columns(
        documents(spark, texts), F.col("text"), schema, compute_sizes
    )
    assert collect_sorted_by_id(sizes_df, "size") == [len(text or "") for text in texts]
    assert max(collect_sorted_by_id(sizes_df, "before_last")) < 4_000
