"""Gradient boosting of many candidates at once, for trees that see one feature each.

With three features and a share of 30 % per tree, every tree splits a single feature. A
boosted model is then a sum of one step function for each feature, and a tree of any
depth follows from the residual sums in the bins of its feature. So one pass over the
rows adds the next tree to every candidate and fold, instead of one pass for each level
of each tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Candidate:
    """Settings of one model. Rows of ``held_out`` (a fold; -1 for none) don't teach it."""

    rate: float
    depth: int
    held_out: int = -1


def _leaf_means(sums: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """The leaf mean of each bin after growing a regression tree over ordered bins."""
    out, open_nodes = np.zeros(len(sums)), [(0, len(sums), depth)]
    total, rows = np.concatenate(([0.0], np.cumsum(sums))), np.concatenate(([0], np.cumsum(counts)))
    while open_nodes:
        begin, end, left = open_nodes.pop()
        size, whole = rows[end] - rows[begin], total[end] - total[begin]
        if left and size > 1:
            n = rows[begin + 1:end] - rows[begin]
            s = total[begin + 1:end] - total[begin]
            usable = (n > 0) & (n < size)
            gain = np.where(usable, s ** 2 / np.maximum(n, 1) + (whole - s) ** 2 / np.maximum(size - n, 1), -1.0)
            if usable.any() and gain.max() > whole ** 2 / size * (1 + 1e-12):
                cut = begin + 1 + int(gain.argmax())
                open_nodes += [(begin, cut, left - 1), (cut, end, left - 1)]
                continue
        out[begin:end] = whole / size if size else 0.0
    return out


@dataclass(frozen=True)
class BoostedSteps:
    """Fitted candidates: the steps of feature f are ``steps[f][candidate, bin]``."""

    features: tuple[str, ...]
    splits: tuple[np.ndarray, ...]
    start: np.ndarray
    steps: tuple[np.ndarray, ...]

    def bins(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.searchsorted(cuts, batch.column(f).to_numpy(zero_copy_only=False), side="left")
                for f, cuts in zip(self.features, self.splits)]

    def scores(self, bins: list[np.ndarray]) -> np.ndarray:
        """Predictions, one row for each input row and one column for each candidate."""
        return self.start + sum(steps[:, at].T for steps, at in zip(self.steps, bins))

    def predict(self, rows: DataFrame, out: str) -> DataFrame:
        """Add the predictions of all candidates as an array column."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

        def score(batches):
            for batch in batches:
                found = self.scores(self.bins(batch))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))],
                                                 [*batch.schema.names, out])

        return rows.mapInArrow(score, f"{fields}, `{out}` array<double>")


def boost_together(train: DataFrame, features, label: str, fold: str, candidates: list[Candidate],
                   rounds: int = 100, bins: int = 256, seed: int = 42) -> BoostedSteps:
    """Fit all candidates by squared loss; each round draws one feature for its trees.

    A feature is cut at up to ``bins`` - 1 quantiles. ``features``, ``label`` and
    ``fold`` are non-null numeric columns. What a task hands over has a fixed size.
    """
    features = tuple(features)
    rows = train.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("y"),
                        F.col(fold).cast("int").alias("fold"))
    quantiles = rows.approxQuantile(list(features), [i / bins for i in range(1, bins)], 0.001)
    splits = tuple(np.unique(q) for q in quantiles)
    held = np.array([c.held_out for c in candidates])
    means = {f: rows.where(F.col("fold") != int(f)).agg(F.avg("y")).first()[0] or 0.0 for f in set(held.tolist())}
    model = BoostedSteps(features, splits, np.array([means[f] for f in held.tolist()]),
                         tuple(np.zeros((len(candidates), len(cuts) + 1)) for cuts in splits))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        drawn = int(rng.integers(len(features)))
        size = len(splits[drawn]) + 1

        def residuals(batches, model=model, drawn=drawn, size=size):
            total = np.zeros((2, size, len(held)))
            for batch in batches:
                at = model.bins(batch)
                taught = batch.column("fold").to_numpy()[:, None] != held
                left = batch.column("y").to_numpy()[:, None] - model.scores(at)
                np.add.at(total[0], at[drawn], left * taught)
                np.add.at(total[1], at[drawn], taught)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = (rows.mapInArrow(residuals, "place long, value double").groupBy("place")
                 .agg(F.sum("value").alias("value")).toArrow())
        total = np.zeros(2 * size * len(held))
        total[found.column("place").to_numpy()] = found.column("value").to_numpy()
        sums, counts = total.reshape(2, size, len(held))
        steps = [s.copy() for s in model.steps]
        for number, candidate in enumerate(candidates):
            steps[drawn][number] += candidate.rate * _leaf_means(sums[:, number], counts[:, number].astype(int), candidate.depth)
        model = BoostedSteps(features, splits, model.start, tuple(steps))
    return model
