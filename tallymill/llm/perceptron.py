"""A binary classifier with one hidden layer to capture feature interactions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.descent import Adam, sigmoid

N_HIDDEN_UNITS = 48
N_STEPS = 4_000
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Perceptron(NamedTuple):
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.units(features) @ self.output + self.output_bias

    def units(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)


def fit_perceptron(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Perceptron:
    """Minimise the log loss over the rows of `features`. With empty input, all log-odds are zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, N_HIDDEN_UNITS))
    model = Perceptron(
        hidden_weights, np.zeros(N_HIDDEN_UNITS), np.zeros(N_HIDDEN_UNITS), np.zeros(1)
    )
    optimiser = Adam(model)
    for step in range(N_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        activations = model.units(features[batch_indices])
        d_logits = (
            sigmoid(activations @ model.output + model.output_bias)
            - labels[batch_indices]
        ) / BATCH_SIZE
        d_hidden = np.outer(d_logits, model.output) * (activations > 0)
        gradients = Perceptron(
            features[batch_indices].T @ d_hidden + WEIGHT_DECAY * model.hidden,
            d_hidden.sum(axis=0),
            d_logits @ activations + WEIGHT_DECAY * model.output,
            d_logits.sum(keepdims=True),
        )
        optimiser.step(gradients, LEARNING_RATE * (1 - step / N_STEPS))
    return model
