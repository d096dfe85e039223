"""Optimizer and activation function shared by the neural networks trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Arrays = Sequence[np.ndarray]


class Adam:
    """Adam optimizer that updates weights in place (Kingma and Ba, 2015)."""

    def __init__(self, model: Arrays, betas: tuple[float, float] = (0.9, 0.99)) -> None:
        self._model = model
        self._decays = betas
        self._n_steps = 0
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in model
        ]

    def step(self, gradients: Arrays, learning_rate: float) -> None:
        self._n_steps += 1
        beta1, beta2 = self._decays
        learning_rate *= (1 - beta2**self._n_steps) ** 0.5 / (1 - beta1**self._n_steps)
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            self._model, gradients, self._moments
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
