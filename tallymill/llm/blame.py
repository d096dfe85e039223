"""Attribute document-level labels to a sparse set of features using a noisy-OR model.

Each feature independently triggers a positive label with its own probability, and a text is
positive if any feature triggers. Expectation-maximization (EM) splits responsibility for each
positive text among its features. This explains away features that merely co-occur with predictive
ones, which raw counts of positive and negative texts cannot do.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallymill.llm.arrays import RaggedArray

N_ITERATIONS = 30
# Leak probability (a positive label caused by no feature). Also each feature's initial probability.
BACKGROUND_RATE = 0.01
# Smoothing: discount this many positives per feature as noise and add as many negatives.
CHANCE_TEXTS = 2


def select_candidate_features(
    n_positive: np.ndarray, n_texts: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return a mask of features with enough positives. Pruning the rest saves most of the work."""
    return n_positive > np.maximum(
        CHANCE_TEXTS, positive_rate * n_texts + np.sqrt(n_texts) / 2
    )


def estimate_feature_probabilities(
    positive_blocks: Sequence[RaggedArray], n_texts: np.ndarray
) -> np.ndarray:
    """Estimate each feature's probability from blocks of the positive texts' distinct features.

    `n_texts` is each feature's document frequency across both positive and negative texts.
    """
    n_positive = sum(
        np.bincount(block.values, minlength=len(n_texts)) for block in positive_blocks
    )
    update_scale = (1 - CHANCE_TEXTS / np.maximum(n_positive, CHANCE_TEXTS)) / (
        n_texts + CHANCE_TEXTS
    )
    feature_probs = np.full(len(n_texts), BACKGROUND_RATE)
    for _ in range(N_ITERATIONS):
        log_inactive_probs = np.log1p(-feature_probs)
        inverse_prob_sums = np.zeros(len(n_texts))
        for block in positive_blocks:
            text_probs = -np.expm1(
                block.holding(log_inactive_probs[block.values]).sums() - BACKGROUND_RATE
            )
            inverse_prob_sums += np.bincount(
                block.values, block.per_value(1 / text_probs), len(n_texts)
            )
        feature_probs *= update_scale * inverse_prob_sums
    return feature_probs
