"""Tests for the Bloom filter language model and exact unigram scores against in-memory counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import blocks, bloom, language_model, queries, unigrams
from tallymill.llm.arrays import RaggedArray
from tallymill.llm.language_model import fit_language_model, score_texts
from tests.helpers import append_parquet_file, create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_words,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    *(generate_text(n % 30, 80, "ka lo mi") for n in range(60)),
    *EDGE_CASE_TEXTS,
]
SCORING_TEXTS = [
    generate_text(0, 80, "ka lo mi"),
    generate_text(99, 80, "KA lo zu"),
    generate_text(1, 50_000),
    *EDGE_CASE_TEXTS,
]


def tokens(text):
    return [*lower_words(text), None]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(score)


def reference_ngram_scores(training_texts, texts, order):
    def extract_ngrams(text):
        padded = ["<start>"] * (order - 1) + tokens(text)
        return [
            tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)
        ]

    exact_counts = Counter(
        g[n:]
        for text in training_texts
        for g in extract_ngrams(text)
        for n in range(order)
    )
    counts = Counter(
        {g: (3 * 2 ** (n.bit_length() - 1) - 1) / 2 for g, n in exact_counts.items()}
    )
    total = sum(count + 0.1 for ngram, count in counts.items() if len(ngram) == 1) + 0.1
    counts.update({("<start>",) * n: counts[None,] for n in range(1, order)})
    for text in texts:
        score = 0
        for ngram in extract_ngrams(text):
            probability = (counts[ngram[-1:]] + 0.1) / total
            for n in range(2, order + 1):
                if context_count := counts[ngram[-n:-1]]:
                    probability = (
                        0.3 * counts[ngram[-n:]] / context_count + 0.7 * probability
                    )
            score += math.log10(probability)
        yield score


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(0)
    stored_keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    levels = bloom.quantise(rng.zipf(1.5, len(stored_keys)))
    words = bloom.build_shard(stored_keys, levels)
    shards = RaggedArray.of_sizes(words, [len(words)])
    errors = bloom.read_levels(shards, stored_keys) - levels
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (bloom.read_levels(shards, absent_keys) > 0).mean() < 0.02
    assert bloom.quantise(np.array([1, 2, 3, 4, 7, 8])).tolist() == [1, 2, 2, 3, 3, 4]


def test_full_shard_built_from_tags_supports_lookup_by_key():
    stored_keys, absent_keys = (
        np.random.default_rng(1).integers(2**64, size=(2, 2**21), dtype=np.uint64) | 1
    )
    words = bloom.build_shard(
        bloom.get_key_tags(stored_keys), np.ones(len(stored_keys), int)
    )
    shard = RaggedArray.of_sizes(words, [len(words)])
    assert bloom.read_levels(shard, stored_keys).min() == 1
    assert (bloom.read_levels(shard, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_overprovisioned_filter_matches_quantised_reference_scores(
    spark, monkeypatch, order
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 3_000)
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 20_000)
    model = fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)), order
    )
    scores = collect_sorted_by_id(
        score_texts(
            with_conflicting_columns(documents(spark, SCORING_TEXTS), "score"), model
        ),
        "score",
    )
    assert model.n_shards > 2
    assert scores == pytest.approx(
        list(reference_ngram_scores(TRAINING_TEXTS, SCORING_TEXTS, order)), rel=1e-4
    )


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 20_000)
    for module in (blocks, language_model):
        monkeypatch.setattr(module, "BLOCK_BYTES", 20_000)
    model = fit_language_model(documents(spark, TRAINING_TEXTS))
    rows = [
        *enumerate(SCORING_TEXTS + TRAINING_TEXTS * 3),
        (0, SCORING_TEXTS[0]),
        (None, SCORING_TEXTS[1]),
    ]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    expected = Counter(score_texts(docs, model).collect())
    monkeypatch.setattr(language_model, "MAX_BROADCAST_BYTES", 0)
    assert Counter(score_texts(docs, model).collect()) == expected
    assert expected.total() == len(rows)


def test_model_grows_with_corpus_and_learns_word_order(spark):
    phrases = [generate_text(n, 4) for n in range(300)]
    rng = random.Random(0)
    held_out_text, *texts = (" ".join(rng.choices(phrases, k=20)) for _ in range(200))
    model = fit_language_model(documents(spark, texts))
    assert model.n_bytes > 3 * fit_language_model(documents(spark, texts[:10])).n_bytes
    reversed_text = " ".join(reversed(held_out_text.split()))
    scored = score_texts(documents(spark, [held_out_text, reversed_text]), model)
    original_score, reversed_score = collect_sorted_by_id(scored, "score")
    assert reversed_score < 1.5 * original_score < 0


@pytest.mark.parametrize("max_common", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, monkeypatch, max_common
):
    monkeypatch.setattr(unigrams, "MAX_COMMON_TOKENS", max_common)
    counts = unigrams.count_unigrams(documents(spark, TRAINING_TEXTS))
    scored = unigrams.score_unigrams(
        with_conflicting_columns(documents(spark, SCORING_TEXTS)), counts
    )
    actual = collect_sorted_by_id(scored, "n_tokens", "n_known", "unigram_score")
    assert actual == list(reference_unigram_scores(TRAINING_TEXTS, SCORING_TEXTS))


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["a b", None])
    model = fit_language_model(empty_docs)
    counts = unigrams.count_unigrams(empty_docs)
    assert collect_sorted_by_id(score_texts(docs, model), "n_tokens", "score") == [
        (3, 0),
        (1, 0),
    ]
    assert collect_sorted_by_id(
        unigrams.score_unigrams(docs, counts), "unigram_score"
    ) == [0, 0]
    assert score_texts(empty_docs, model).collect() == []


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    docs = sorted(records(small_dir, "documents"), key=lambda doc: doc.doc_id)
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 10 == 0 for doc in docs]
    training_texts = [
        doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    texts = [doc.text for doc in docs]
    rows = sorted(queries.language_model_scores(spark, small_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in training_texts)
    }
    baseline = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert baseline == list(reference_unigram_scores(training_texts, texts))
    expected_total = sum(reference_ngram_scores(training_texts, texts, 2))
    assert sum(row.score for row in rows) == pytest.approx(expected_total, rel=0.01)


def test_query_scores_each_row_once_with_duplicate_or_null_ids(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (1, "b c"), (None, "a z"), (None, "y z"), (2, None)]
    append_parquet_file(
        tmp_path / "documents.parquet", "doc_id bigint, text string", rows
    )
    training_texts = [text for doc_id, text in rows if doc_id is not None]
    actual = queries.language_model_scores(spark, str(tmp_path)).drop(
        "train_tokens", "score"
    )
    actual = list(map(tuple, actual.collect()))
    for (doc_id, _), scores in zip(
        rows, reference_unigram_scores(training_texts, [text for _, text in rows])
    ):
        actual.remove((doc_id, doc_id is None, *scores))
    assert actual == []
