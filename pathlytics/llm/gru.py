"""Gated recurrent layers in numpy: many sequences in step, forwards and backwards."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def forward(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray, mask: np.ndarray | None = None):
    """States after each step, and what ``backward`` needs.

    ``inputs`` (steps, sequences, 3 * size) holds what the input adds to the
    update gate, the reset gate and the new content. Where ``mask`` is 0 a
    sequence keeps its state.
    """
    steps, batch, wide = inputs.shape
    size = wide // 3
    states = np.empty((steps + 1, batch, size), np.float32)
    states[0] = state
    kept = np.empty((3, steps, batch, size), np.float32)
    recurrent = np.empty((steps, batch, size), np.float32)
    for t in range(steps):
        before = states[t]
        added = before @ weights
        gates = sigmoid(inputs[t, :, :2 * size] + added[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(inputs[t, :, 2 * size:] + reset * added[:, 2 * size:])
        after = new + update * (before - new)
        states[t + 1] = after if mask is None else before + mask[t][:, None] * (after - before)
        kept[0, t], kept[1, t], kept[2, t], recurrent[t] = update, reset, new, added[:, 2 * size:]
    return states[1:], (states, kept, recurrent, weights, mask)


def backward(grads: np.ndarray, cache) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, from those of the states."""
    states, (update, reset, new), recurrent, weights, mask = cache
    steps, batch, size = grads.shape
    inputs, added = np.empty((2, steps, batch, 3 * size), np.float32)
    later = np.zeros((batch, size), np.float32)
    for t in reversed(range(steps)):
        total = grads[t] + later
        own = total if mask is None else total * mask[t][:, None]
        content = own * (1 - update[t]) * (1 - new[t] ** 2)
        inputs[t, :, :size] = own * (states[t] - new[t]) * update[t] * (1 - update[t])
        inputs[t, :, size:2 * size] = content * recurrent[t] * reset[t] * (1 - reset[t])
        inputs[t, :, 2 * size:] = content
        added[t] = inputs[t]
        added[t, :, 2 * size:] *= reset[t]
        later = total - own + own * update[t] + added[t] @ weights.T
    return inputs, states[:-1].reshape(-1, size).T @ added.reshape(-1, 3 * size)


class Adagrad:
    """Steps that shrink for weights that have moved much; rows of a table can be updated alone."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate = params, rate
        self.seen = {name: np.full_like(p, 1e-4) for name, p in params.items()}

    def step(self, name: str, grad: np.ndarray) -> None:
        self.seen[name] += grad ** 2
        self.params[name] -= self.rate * grad / np.sqrt(self.seen[name])

    def step_rows(self, name: str, rows: np.ndarray, grads: np.ndarray) -> None:
        """``grads`` has one row for each use of a table row."""
        order = np.argsort(rows, kind="stable")
        distinct, starts = np.unique(rows[order], return_index=True)
        summed = np.add.reduceat(grads[order], starts)
        self.seen[name][distinct] += summed ** 2
        self.params[name][distinct] -= self.rate * summed / np.sqrt(self.seen[name][distinct])
