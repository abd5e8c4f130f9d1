"""Tree regressors on MLlib, and grid search over fixed folds.

MLlib trains trees level by level with distributed split statistics, so a fit scales
with the rows of the training set. Grid search uses ``CrossValidator`` with the
split's own fold column, so every candidate sees the same folds on any cluster, and
fits candidates concurrently.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, functions as F

SEED = 42
MAX_BINS = 256


def decision_tree(max_depth: int = 10, min_leaf: int = 1) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol="cost", predictionCol="prediction",
                                 maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=MAX_BINS,
                                 seed=SEED)


def _share(feature_share: float) -> str:
    return "all" if feature_share >= 1 else str(feature_share)


def boosted_trees(rounds: int = 100, learning_rate: float = 0.1, max_depth: int = 6,
                  subsample: float = 0.7, feature_share: float = 1.0) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss and no minimum split gain."""
    return GBTRegressor(featuresCol="features", labelCol="cost", predictionCol="prediction",
                        maxIter=rounds, stepSize=learning_rate, maxDepth=max_depth,
                        subsamplingRate=subsample, featureSubsetStrategy=_share(feature_share),
                        minInfoGain=0.0, lossType="squared", maxBins=MAX_BINS, seed=SEED)


@dataclass
class GridResult:
    candidates: list[dict]
    scores: list[float]
    best_index: int
    best_model: object


def grid_search(estimator, grid: dict, train: DataFrame, metric: str, order_keys,
                folds: int = 5, parallelism: int = 8) -> GridResult:
    """Cross-validated score of every combination of ``grid`` over the rows' ``fold`` column.

    ``grid`` maps estimator parameter names to value lists. The best candidate has the
    lowest score, ties broken by ``order_keys`` ascending; it is refitted on all of
    ``train``.
    """
    names = list(grid)
    combos = [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]
    builder = ParamGridBuilder()
    maps = []
    for combo in combos:
        maps.append({estimator.getParam(n): v for n, v in combo.items()})
    evaluator = RegressionEvaluator(labelCol="cost", predictionCol="prediction", metricName=metric)

    def cross_validate(concurrency: int):
        cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps or builder.build(),
                            evaluator=evaluator, numFolds=folds, foldCol="fold",
                            parallelism=concurrency, seed=SEED)
        return cv.fit(train)

    try:
        fitted = cross_validate(parallelism)
    except Exception as err:
        # Many concurrent MLlib fits occasionally fail while reading their parameters
        # ("Cannot parse null string"); the fits are deterministic, so rerun them once
        # with less concurrency. Any other error is raised as it is.
        if "Cannot parse null string" not in str(err):
            raise
        fitted = cross_validate(max(1, parallelism // 2))
    scores = list(fitted.avgMetrics)
    best = min(range(len(combos)), key=lambda i: (scores[i], *[combos[i][k] for k in order_keys]))
    cv_best = min(range(len(combos)), key=lambda i: scores[i])
    model = fitted.bestModel if cv_best == best else estimator.copy(maps[best]).fit(train)
    return GridResult(combos, scores, best, model)
