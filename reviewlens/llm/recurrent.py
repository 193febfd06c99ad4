"""A small bidirectional gated recurrent layer in numpy, with backpropagation through time.

Arrays keep the batch as their last axis: (steps, 2, values, batch), where the
second axis is the direction, forward then backward in reading order. Each
cell has an update gate, a reset gate and a candidate; the gates use a
piecewise linear sigmoid, which numpy computes several times faster.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def initial(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def forward(inputs: Iterable[np.ndarray], recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step: (steps, 2, hidden, batch).

    ``inputs`` gives each step's (2, 3 * hidden, batch), ``recurrent`` is
    (2, 3 * hidden, hidden) and ``trace`` collects what ``backward`` needs. The
    second direction's inputs come in reversed order, and so do its states.
    """
    hidden, states = recurrent.shape[2], []
    state = np.zeros((2, hidden, 1), dtype=np.float32)
    for step in inputs:
        carried = recurrent @ state
        gates = step[:, : 2 * hidden] + carried[:, : 2 * hidden]
        gates *= 0.25
        gates += 0.5
        np.clip(gates, 0, 1, out=gates)
        candidate = gates[:, hidden:] * carried[:, 2 * hidden :]
        candidate = candidate + step[:, 2 * hidden :]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((gates, carried[:, 2 * hidden :], candidate))
        state = state - candidate
        state *= gates[:, :hidden]
        state += candidate
        states.append(state)
    return np.stack(states)


def backward(
    change: np.ndarray, states: np.ndarray, recurrent: np.ndarray, trace: list
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``recurrent``, given those of the states."""
    steps, _, hidden, batch = states.shape
    inputs = np.empty((steps, 2, 3 * hidden, batch), dtype=np.float32)
    weights = np.zeros_like(recurrent)
    flow = np.zeros((2, hidden, batch), dtype=np.float32)
    for t in range(steps - 1, -1, -1):
        gates, carried, candidate = trace[t]
        update, reset = gates[:, :hidden], gates[:, hidden:]
        before = states[t - 1] if t else np.zeros_like(flow)
        flow = flow + change[t]
        inner = flow * (1 - update) * (1 - candidate**2)
        inputs[t, :, :hidden] = flow * (before - candidate)
        inputs[t, :, hidden : 2 * hidden] = inner * carried
        inputs[t, :, : 2 * hidden] *= 0.25 * ((gates > 0) & (gates < 1))
        inputs[t, :, 2 * hidden :] = inner
        back = inputs[t].copy()
        back[:, 2 * hidden :] *= reset
        weights += back @ before.transpose(0, 2, 1)
        flow = flow * update + recurrent.transpose(0, 2, 1) @ back
    return inputs, weights


class Adam:
    """Adaptive steps for a dictionary of weights, with the gradient's length limited."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.spread = {k: np.zeros_like(v) for k, v in weights.items()}

    def apply(self, changes: dict[str, np.ndarray]) -> None:
        self.step += 1
        length = float(np.sqrt(sum(np.sum(np.square(g)) for g in changes.values())))
        for k, g in changes.items():
            g = g / max(1.0, length)
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.spread[k] = 0.99 * self.spread[k] + 0.01 * g * g
            mean, spread = self.mean[k] / (1 - 0.9**self.step), self.spread[k] / (1 - 0.99**self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(spread) + 1e-6)
