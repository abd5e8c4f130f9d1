"""Support-vector regression with a radial-basis kernel, by random Fourier features.

The full kernel matrix doesn't distribute. Random Fourier features (Rahimi and Recht,
2007) map each row to D cosines whose inner products approximate the kernel; a linear
support-vector regression on them, with its epsilon-insensitive loss, then approximates
the kernel machine. The cosines are computed inside each task and never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class KernelModel:
    """Directions and phases of the cosines; intercept and weights of the regression."""

    inputs: tuple[str, ...]
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray

    def cosines(self, batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in self.inputs])
        waves = np.sqrt(2.0 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.column_stack((np.ones(batch.num_rows), waves))

    def predict(self, rows: DataFrame, out: str) -> DataFrame:
        """Add the prediction as a double column."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

        def score(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(self.cosines(batch) @ self.weights)],
                                                 [*batch.schema.names, out])

        return rows.mapInArrow(score, f"{fields}, `{out}` double")


def fit_kernel_model(train: DataFrame, inputs, label: str, gamma: float, c: float = 1.0, tube: float = 0.1,
                     dimensions: int = 200, rounds: int = 30, seed: int = 42) -> KernelModel:
    """Minimise |w|^2 / 2 + c * sum(max(0, |residual| - tube)) over all rows.

    Iteratively reweighted least squares: every round is one pass over the rows, in
    which each task sums its weighted products and hands over one small matrix.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(0.0, np.sqrt(2 * gamma), size=(len(inputs), dimensions))
    size = dimensions + 1
    model = KernelModel(tuple(inputs), directions, rng.uniform(0.0, 2 * np.pi, size=dimensions), np.zeros(size))
    penalty = np.eye(size)
    penalty[0, 0] = 1e-9
    for _ in range(rounds):
        def products(batches, model=model):
            total = np.zeros((size, size + 1))
            for batch in batches:
                x, y = model.cosines(batch), batch.column(label).to_numpy(zero_copy_only=False)
                residual = y - x @ model.weights
                beyond = np.abs(residual) - tube
                pull = np.where(beyond > 0, c / np.maximum(beyond, 1e-3), 0.0)
                total += (x * pull[:, None]).T @ np.column_stack((x, y - np.sign(residual) * tube))
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "value"])

        summed = (train.select(*inputs, label).mapInArrow(products, "place long, value double")
                  .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow())
        if not summed.num_rows:
            break
        total = summed.column("value").to_numpy().reshape(size, size + 1)
        weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
        moved = np.abs(weights - model.weights).max()
        model = KernelModel(model.inputs, directions, model.phases, weights)
        if moved < 1e-3:
            break
    return model
