"""Toxicity model with word and character n-gram embeddings, and its training loop.

Each word's embedding is concatenated with the mean embedding of its character n-grams, so
out-of-vocabulary and misspelled words still have a representation. A text's logit is the maximum
over its windows. Labels are per text, and gradients flow only through the highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import RaggedArray
from tallymill.llm.blame import (
    estimate_feature_probabilities,
    select_candidate_features,
)
from tallymill.llm.blocks import block_bounds
from tallymill.llm.descent import Adam, sigmoid
from tallymill.llm.recurrent import Network, ForwardPass
from tallymill.llm.word_windows import NGRAM_HASH_BITS, TokenizedTexts

# Forward pass batch size, chosen so that the arrays fit in the CPU cache.
WINDOWS_PER_PASS = 512

# A word or n-gram is initialized near LABEL_ASSOCIATION_SCALE if it occurs only in toxic texts, and
# to zero unless its association with the toxic label exceeds NOISE_STD_ERRORS standard errors.
LABEL_ASSOCIATION_SCALE = 4.0
NOISE_STD_ERRORS = 2.5
# A word has about 15 n-grams, and one with full attribution must still stand out after averaging.
NGRAM_ATTRIBUTION_SCALE = 30.0


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters. `vector_size` must be at least 2."""

    max_words: int = 200_000
    vector_size: int = 4
    n_units: int = 12
    n_steps: int = 240
    texts_per_step: int = 32
    network_rate: float = 0.02
    vector_rate: float = 2.0
    seed: int = 0


class Weights(NamedTuple):
    """`word_vectors` has one column per sorted `vocabulary` hash, plus zeros for unknown words."""

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: Network

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.vocabulary, hashes)
        is_known = indices < len(self.vocabulary)
        is_known[is_known] = self.vocabulary[indices[is_known]] == hashes[is_known]
        return np.where(is_known, indices, len(self.vocabulary))


class WindowPredictions:
    """Per-window `logits` for a block of texts."""

    def __init__(self, weights: Weights, texts: pa.Array) -> None:
        self.reading = TokenizedTexts.of(texts)
        self.windows, ngrams = self.reading.windows(), self.reading.grams
        self.entries = weights.entries(self.reading.hashes)
        ngram_means = [
            ngrams.holding(component.take(ngrams.values)).sums() / ngrams.sizes
            for component in weights.gram_vectors
        ]
        embeddings = np.vstack(
            [weights.word_vectors.take(self.entries, axis=1), ngram_means]
        )
        self._vectors = np.pad(embeddings.astype(np.float32), [(0, 0), (0, 1)])
        batch_logits = (
            ForwardPass(
                weights.network, self.inputs(slice(start, start + WINDOWS_PER_PASS))
            ).logits
            for start in range(0, len(self.windows.values), WINDOWS_PER_PASS)
        )
        self.logits = self.windows.holding(np.concatenate(list(batch_logits)))

    def inputs(self, window_indices: slice | np.ndarray) -> np.ndarray:
        return self._vectors.take(
            self.windows.values[window_indices].T, axis=1
        ).swapaxes(0, 1)

    def worst_windows(self) -> np.ndarray:
        """Return the index of each text's highest-logit window, taking the first on ties."""
        logits = self.logits
        max_logits = np.maximum.reduceat(logits.values, logits.firsts)
        candidates = np.flatnonzero(logits.values == logits.per_value(max_logits))
        return candidates[np.searchsorted(candidates, logits.firsts)]


def train(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float, config: TrainingConfig
) -> Weights:
    """Train on texts of both classes, for a corpus whose toxic fraction is `toxic_prior`.

    Each step samples a class-balanced batch and weights the examples by their class priors.
    """
    rng = np.random.default_rng(config.seed)
    weights = _initialize_weights(texts, is_toxic, config, rng)
    optimizer = Adam(weights.network)
    n_per_class = config.texts_per_step // 2
    class_indices = np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)
    sample_weights = (
        np.repeat([1 - toxic_prior, toxic_prior], n_per_class) / n_per_class
    )
    for step in range(config.n_steps):
        batch = np.concatenate(
            [rng.choice(indices, n_per_class) for indices in class_indices]
        )
        predictions = WindowPredictions(weights, texts.take(batch))
        top_windows = predictions.worst_windows()
        forward = ForwardPass(
            weights.network, predictions.inputs(top_windows), for_training=True
        )
        d_logits = (sigmoid(forward.logits) - is_toxic[batch]) * sample_weights
        d_network, d_inputs = forward.gradients(d_logits.astype(np.float32))
        decay = 1 - step / config.n_steps
        optimizer.step(d_network, decay * config.network_rate)
        _update_embeddings(
            weights, predictions, top_windows, -decay * config.vector_rate * d_inputs
        )
    return weights


def _update_embeddings(
    weights: Weights,
    predictions: WindowPredictions,
    window_indices: np.ndarray,
    deltas: np.ndarray,
) -> None:
    """Apply plain SGD updates. Unlike adaptive ones, they barely change a rare word's embedding."""
    words = predictions.windows.values[window_indices].T
    word_deltas, ngram_deltas = np.split(deltas.swapaxes(0, 1)[:, words >= 0], 2)
    ngrams = predictions.reading.grams.take(words[words >= 0])
    for component, delta in zip(weights.word_vectors, word_deltas):
        np.add.at(component, predictions.entries[words[words >= 0]], delta)
        component[-1] = 0
    for component, delta in zip(weights.gram_vectors, ngram_deltas):
        np.add.at(
            component,
            ngrams.values,
            ngrams.per_value(delta / ngrams.sizes).astype(np.float32),
        )


def _initialize_weights(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Weights:
    """Initialize the model, with embeddings at zero except for two label-derived dimensions.

    The first holds a word's or n-gram's association with the toxic label, and the second its
    attribution score (see `blame`). A toxic text has a few predictive words among hundreds. With
    random embeddings, the network would overfit to the others before finding those.
    """
    words = ([], [])
    ngram_counts = np.zeros((2, 2**NGRAM_HASH_BITS), np.int64)
    for label in (0, 1):
        for text_words, text_ngrams in _iter_distinct_features(
            texts.filter(is_toxic == label)
        ):
            words[label].append(text_words.values)
            ngram_counts[label] += np.bincount(
                text_ngrams.values, minlength=2**NGRAM_HASH_BITS
            )

    hashes, n_texts = np.unique(np.concatenate(words[0] + words[1]), return_counts=True)
    n_toxic = np.bincount(
        np.searchsorted(hashes, np.concatenate(words[1])), minlength=len(hashes)
    )
    most_frequent = np.sort(np.argsort(-n_texts, kind="stable")[: config.max_words])
    selected = most_frequent[n_texts[most_frequent] > 1]
    word_counts = np.pad(
        [(n_texts - n_toxic)[selected], n_toxic[selected]], [(0, 0), (0, 1)]
    )
    weights = Weights(
        hashes[selected],
        np.zeros((config.vector_size, len(selected) + 1), np.float32),
        np.zeros((config.vector_size, 2**NGRAM_HASH_BITS), np.float32),
        Network.drawn(2 * config.vector_size, config.n_units, rng),
    )
    word_stats = word_counts[1], word_counts.sum(axis=0), is_toxic.mean()
    ngram_stats = ngram_counts[1], ngram_counts.sum(axis=0), is_toxic.mean()
    weights.word_vectors[0], weights.gram_vectors[0] = _compute_label_association(
        *word_stats
    ), _compute_label_association(*ngram_stats)

    is_candidate_word = select_candidate_features(*word_stats)
    is_candidate_ngram = select_candidate_features(*ngram_stats)
    candidate_words, candidate_ngrams = [], []
    for text_words, text_ngrams in _iter_distinct_features(texts.filter(is_toxic)):
        vocab_ids = weights.entries(text_words.values)
        candidate_words.append(
            text_words.holding(vocab_ids).where(is_candidate_word[vocab_ids])
        )
        candidate_ngrams.append(
            text_ngrams.where(is_candidate_ngram[text_ngrams.values])
        )
    weights.word_vectors[1] = LABEL_ASSOCIATION_SCALE * estimate_feature_probabilities(
        candidate_words, word_stats[1]
    )
    # Attribution is split across a stem's n-grams. The square root keeps each share significant.
    weights.gram_vectors[1] = (
        NGRAM_ATTRIBUTION_SCALE
        * estimate_feature_probabilities(candidate_ngrams, ngram_stats[1]) ** 0.5
    )
    return weights


def _iter_distinct_features(
    texts: pa.Array,
) -> Iterator[tuple[RaggedArray, RaggedArray]]:
    """Yield each text's distinct word hashes and n-gram buckets, one block at a time."""
    for start, end in block_bounds(texts):
        tokenized = TokenizedTexts.of(texts[start:end])
        words = tokenized.texts.distinct()
        ngrams = tokenized.grams.take(words.values)
        text_ngrams = RaggedArray(ngrams.values, ngrams.bounds[words.bounds])
        yield words.holding(tokenized.hashes[words.values]), text_ngrams.distinct()


def _compute_label_association(
    n_toxic: np.ndarray, n_texts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score how far each feature's toxic rate exceeds `base_rate` plus sampling noise."""
    noise_threshold = base_rate * n_texts + NOISE_STD_ERRORS * np.sqrt(n_texts) / 2
    excess_rate = np.maximum(n_toxic - noise_threshold, 0) / np.maximum(n_texts, 1)
    return LABEL_ASSOCIATION_SCALE * excess_rate / (1 - base_rate)
