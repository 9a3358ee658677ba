"""Numerical optimisation helpers for fitting a classifier on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    step: float,
    n_steps: int = 300,
) -> np.ndarray:
    """Run Nesterov accelerated gradient descent. ``step`` should be at most 1 / curvature."""
    params = lookahead = initial_params
    for iteration in range(n_steps):
        previous = params
        params = lookahead - step * gradient(lookahead)
        lookahead = params + iteration / (iteration + 3) * (params - previous)
    return params
