"""Forward and backward passes for a bidirectional GRU with attention pooling.

The cells follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Inputs have shape
(steps, features, windows). Windows form the last axis so that operations are vectorized over them,
and the two directions are stacked so that a single operation computes both.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.descent import sigmoid


class Network(NamedTuple):
    """Network weights. Each direction's rows are ordered: reset gates, update gates, candidates."""

    from_input: np.ndarray
    from_state: np.ndarray
    cell_bias: np.ndarray
    to_keys: np.ndarray
    query: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def drawn(cls, n_features: int, n_units: int, rng: np.random.Generator) -> Network:
        """Randomly initialize a network with `n_units` hidden units per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            from_input=init_weights(2, 3 * n_units, n_features),
            from_state=init_weights(2, 3 * n_units, n_units),
            cell_bias=np.zeros((2, 3 * n_units, 1), np.float32),
            to_keys=init_weights(n_units, 2 * n_units),
            query=init_weights(n_units),
            output=np.zeros(2 * n_units, np.float32),
            output_bias=np.zeros(1, np.float32),
        )


class ForwardPass:
    """A forward pass over a batch of windows, exposing `logits` and per-step `attention`."""

    def __init__(
        self, network: Network, inputs: np.ndarray, for_training: bool = False
    ) -> None:
        self._network = network
        self._inputs = _stack_bidirectional(inputs)
        self._cells = []
        n_steps, _, n_windows = inputs.shape
        n = network.from_state.shape[-1]
        state = np.zeros((2, n, n_windows), inputs.dtype)
        self._states = np.empty((n_steps, 2 * n, n_windows), inputs.dtype)
        for step in range(n_steps):
            x_proj = network.from_input @ self._inputs[step] + network.cell_bias
            h_proj = network.from_state @ state
            gates = sigmoid(x_proj[:, : 2 * n] + h_proj[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(x_proj[:, 2 * n :] + reset * h_proj[:, 2 * n :])
            if for_training:
                self._cells.append(
                    (state, reset, update, h_proj[:, 2 * n :], candidate)
                )
            state = candidate + update * (state - candidate)
            self._states[step, :n], self._states[-1 - step, n:] = state

        self._keys = np.tanh(network.to_keys @ self._states)
        attn_scores = network.query @ self._keys
        exp_scores = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention = exp_scores / exp_scores.sum(axis=0)
        self._pooled = np.einsum("tb,thb->hb", self.attention, self._states)
        self.logits = network.output @ self._pooled + network.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Network, np.ndarray]:
        """Backpropagate `d_logits` to the weights and inputs. Requires `for_training=True`."""
        network = self._network
        d_pooled = np.outer(network.output, d_logits)
        d_attn_scores = self.attention * ((self._states - self._pooled) * d_pooled).sum(
            axis=1
        )
        d_keys = network.query[:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        d_states = self.attention[:, None] * d_pooled + network.to_keys.T @ d_keys
        d_forward, d_backward = np.split(d_states, 2, axis=1)

        d_state, d_x_proj, d_h_proj = 0, [], []
        for step in reversed(range(len(self._cells))):
            prev_state, reset, update, candidate_h_proj, candidate = self._cells[step]
            d_state = d_state + np.stack([d_forward[step], d_backward[-1 - step]])
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + network.from_state.mT @ d_h_proj[-1]

        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])
        d_network = Network(
            from_input=(d_x_proj @ self._inputs.mT).sum(axis=0),
            from_state=(d_h_proj @ np.stack([cell[0] for cell in self._cells]).mT).sum(
                axis=0
            ),
            cell_bias=d_x_proj.sum(axis=(0, 3))[..., None],
            to_keys=(d_keys @ self._states.mT).sum(axis=0),
            query=np.einsum("tb,tkb->k", d_attn_scores, self._keys),
            output=self._pooled @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )
        d_inputs = network.from_input.mT @ d_x_proj
        return d_network, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)
