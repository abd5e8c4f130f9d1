"""Small linear models fitted on the driver from a bounded sample of feature rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float, steps: int = 30) -> np.ndarray:
    """Weights of a dense logistic model by Newton's method, drawn to ``prior`` with ``strength``."""
    w = prior.astype(float).copy()
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + strength * (w - prior)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_sparse(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, columns: int,
               penalty: float = 1e-4, steps: int = 300, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model over sparse rows (in order), for labels between 0 and 1.

    The entries are worked through in blocks of rows, so little memory is needed beside them.
    """
    w, bias = np.zeros(columns), 0.0
    seen, seen_bias = np.full(columns, 1e-8), 1e-8
    cuts = np.unique(np.append(np.arange(0, len(y), 500), len(y)))
    blocks = list(zip(cuts, cuts[1:], np.searchsorted(row, cuts), np.searchsorted(row, cuts[1:])))
    for _ in range(steps):
        gradient, total = np.zeros(columns), 0.0
        for first, beyond, a, b in blocks:
            local, held = row[a:b] - first, column[a:b]
            error = sigmoid(bias + np.bincount(local, value[a:b] * w[held], minlength=beyond - first)) - y[first:beyond]
            gradient += np.bincount(held, value[a:b] * error[local], minlength=columns)
            total += error.sum()
        gradient = gradient / len(y) + penalty * w
        seen += gradient ** 2
        seen_bias += (total / len(y)) ** 2
        w -= rate * gradient / np.sqrt(seen)
        bias -= rate * (total / len(y)) / np.sqrt(seen_bias)
    return w, bias
