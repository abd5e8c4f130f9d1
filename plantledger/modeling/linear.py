"""Ordinary least squares with an intercept, fitted from distributed moment sums.

Two aggregations over the training rows give the feature and label means and the
centred cross-product sums; the small normal-equation system is solved on the driver,
with the minimum-norm solution when features are collinear. Centring keeps the sums free of cancellation for large feature values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self) -> Column:
        out = F.lit(self.intercept)
        for name, w in zip(self.features, self.coefficients):
            out = out + F.lit(float(w)) * F.col(name).cast("double")
        return out


def _least_norm(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """The shortest of all least-squares solutions.

    The rank is judged on standardised features, so it doesn't depend on their units.
    """
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(xtx / np.outer(scale, scale))
    real = values > 1e-10 * max(values.max(initial=0.0), 1e-300)
    inverse = (vectors[:, real] / values[real]) @ vectors[:, real].T
    w = inverse @ (xty / scale) / scale
    free = vectors[:, ~real] / scale[:, None]
    return w - free @ np.linalg.lstsq(free, w, rcond=None)[0] if free.size else w


def fit_least_squares(train: DataFrame, features, label: str) -> LinearFit:
    features = tuple(features)
    cols = list(features) + [label]
    means_row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    means = {c: means_row[c] for c in cols}
    if means[label] is None:
        raise ValueError("no training rows")
    d = {c: F.col(c).cast("double") - F.lit(means[c]) for c in cols}
    aggs = []
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.sum(d[a] * d[b]).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(d[a] * d[label]).alias(f"xy_{a}"))
    sums = train.agg(*aggs).first()
    n = len(features)
    xtx = np.zeros((n, n))
    xty = np.zeros(n)
    for i, a in enumerate(features):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{a}_{features[j]}"]
        xty[i] = sums[f"xy_{a}"]
    w = _least_norm(xtx, xty)
    intercept = means[label] - float(sum(w[i] * means[f] for i, f in enumerate(features)))
    return LinearFit(features, float(intercept), tuple(float(x) for x in w))
