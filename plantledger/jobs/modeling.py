"""Cost-model jobs: the base models (month, technology number and MWh, unscaled) and the
forecast models (thirteen scaled forecast features), with their tuning and evaluation.

Training inputs are small aggregates of the ledger (one row per unit and month), but
every job still reads the whole tables; the split rows are written once to the work
folder so that model fitting, which scans them many times, starts from a short lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plantledger.catalog import COMPETITORS, PUMPED_STORAGE, technology_number
from plantledger.jobs.chain import LedgerChain
from plantledger.modeling import evaluation, trees
from plantledger.modeling.boosting import Candidate, boost_together
from plantledger.modeling.features import assemble, standard_scale
from plantledger.modeling.forest import unseen_forest_predictions
from plantledger.modeling.kernel import fit_kernel_model
from plantledger.modeling.linear import fit_least_squares
from plantledger.modeling.neighbors import (
    first_of_each_point,
    knn_predict,
    knn_predict_all_k,
    lsh_neighbours,
    nearest_neighbours,
)
from plantledger.modeling.rolling import rolling_predictions
from plantledger.modeling.split import assign_split
from plantledger.operators.stats import fit_moments
from plantledger.plans.margins import FORECAST_FEATURES, technology_monthly as monthly_totals
from plantledger.session import materialize, work_path

KEYS = ["month", "unit", "technology"]
BASE_FEATURES = ["month", "num_tech", "power_mwh"]
FOLDS = 5


def base_model_rows(spark: SparkSession, folder: str, chain: LedgerChain | None = None) -> DataFrame:
    """cost_training_set rows with their split, written once and read back."""
    split = assign_split((chain or LedgerChain(spark, folder)).training, "unit", "month", FOLDS)
    return materialize(split, spark, "base_model_rows").persist()


def _predictions(rows: DataFrame, prediction, keys=KEYS) -> DataFrame:
    return rows.select(*keys, "cost", prediction.alias("prediction")).withColumn(
        "residual", F.col("cost") - F.col("prediction"))


def _test(rows):
    return rows.where(F.col("is_test"))


def _train(rows):
    return rows.where(~F.col("is_test"))


def cost_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded hold-out split and five folds of the cost training rows."""
    split = assign_split(LedgerChain(spark, folder).training, "unit", "month", FOLDS)
    return split.select(*KEYS, "is_test", "fold")


# ---------------------------------------------------------------- linear model

def linear_predictions(rows: DataFrame) -> DataFrame:
    fit = fit_least_squares(_train(rows), BASE_FEATURES, "cost")
    return _predictions(_test(rows), fit.predict())


def linear_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions of cost for the held-out rows."""
    return linear_predictions(base_model_rows(spark, folder))


def absolute_error(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.absolute_error(linear_cost_model(spark, folder))


def squared_error(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.squared_error(linear_cost_model(spark, folder))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.residual_histogram(linear_cost_model(spark, folder))


# ---------------------------------------------------------------- nearest neighbours

def _knn_test_predictions(rows: DataFrame, k: int) -> DataFrame:
    neighbours = nearest_neighbours(_test(rows), _train(rows), BASE_FEATURES, "cost", k, KEYS, ["unit", "month"])
    pred = knn_predict(neighbours, KEYS, "cost", k)
    return _predictions(_test(rows).join(pred, KEYS, "left"), F.col("prediction"))


def knn_cost_model(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Mean cost of the k nearest training rows for every held-out row."""
    return _knn_test_predictions(base_model_rows(spark, folder), k)


def knn_grid(rows: DataFrame, ks=range(3, 50)) -> DataFrame:
    """Cross-validated MAE per k, the best k, and its test MAE.

    For the folds, each training row is a query of its own fold and a reference of the
    other folds (the reference rows are replicated once per fold they serve); one exact
    search ranked to max(k) scores every k with a running mean.
    """
    ks = list(ks)
    kmax = max(ks)
    train = _train(rows)
    queries = train.withColumn("g", F.col("fold"))
    serve = F.explode(F.array(*[F.lit(f) for f in range(FOLDS)]))
    refs = train.withColumn("g", serve).where(F.col("g") != F.col("fold"))
    cv_neighbours = nearest_neighbours(queries, refs, BASE_FEATURES, "cost", kmax, KEYS, ["unit", "month"],
                                       group="g")
    cv_pred = knn_predict_all_k(cv_neighbours, KEYS, "cost", ks).join(
        train.select(*KEYS, "cost", "fold"), KEYS)
    per_fold = cv_pred.groupBy("k", "fold").agg(F.avg(F.abs(F.col("cost") - F.col("prediction"))).alias("mae"))
    cv = per_fold.groupBy("k").agg(F.avg("mae").alias("cv_mae"))
    test_neighbours = nearest_neighbours(_test(rows), train, BASE_FEATURES, "cost", kmax, KEYS, ["unit", "month"])
    test_pred = knn_predict_all_k(test_neighbours, KEYS, "cost", ks).join(_test(rows).select(*KEYS, "cost"), KEYS)
    test = test_pred.groupBy("k").agg(F.avg(F.abs(F.col("cost") - F.col("prediction"))).alias("test_mae"))
    best = F.row_number().over(Window.orderBy("cv_mae", "k")) == 1
    return (
        cv.join(test, "k", "left")
        .withColumn("best", best)
        .select(F.col("k").cast("int"), "cv_mae", "best",
                F.when(F.col("best"), F.col("test_mae")).alias("test_mae"))
    )


def knn_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour count from 3 to 49 chosen by five-fold cross-validated MAE."""
    return knn_grid(base_model_rows(spark, folder))


def crowded_radius(train: DataFrame, spans: list[float], k: int, size: int, parts: int = 64) -> float | None:
    """The radius that holds about 4k rows where the widest feature's values lie closest together."""
    widest = BASE_FEATURES[spans.index(max(spans))]
    cuts = train.approxQuantile(widest, [i / parts for i in range(parts + 1)], 0.1 / parts)
    gaps = [b - a for a, b in zip(cuts, cuts[1:]) if b > a]
    return min(gaps) * parts * 4 * k / size if gaps and size > 4 * k else None


def neighbours_within_reach(test: DataFrame, train: DataFrame, k: int, size: int, spans: list[float]) -> DataFrame:
    """(key, nn_mean, candidates): the mean cost of the k nearest LSH candidates of each test row."""
    spark = test.sparkSession
    whole = sum(s * s for s in spans) ** 0.5 or 1.0
    train = materialize(first_of_each_point(train, BASE_FEATURES, ["unit", "month"], k), spark, "lsh_references")
    radius = min(whole, crowded_radius(train, spans, k, size) or whole)
    found, waiting = None, test
    while True:
        last = radius >= 2 * whole
        near = lsh_neighbours(waiting, train, BASE_FEATURES, "cost", k, KEYS, ["unit", "month"],
                              threshold=radius, bucket_length=radius)
        means = materialize(near.groupBy(*KEYS).agg(F.avg("cost").alias("nn_mean"), F.count(F.lit(1)).alias("candidates")),
                            spark, "lsh_neighbours")
        done = means if last else means.where(F.col("candidates") >= min(k, size))
        found = done if found is None else found.unionByName(done)
        waiting = waiting.join(done, KEYS, "left_anti")
        if last or waiting.isEmpty():
            return found
        radius *= 4


def knn_lsh_cost_model(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Neighbour estimate from random-projection LSH candidates.

    The search starts with a radius that holds about 4k training rows where these lie
    closest together, and is widened for the rows that have found fewer than k, until all
    have k or have seen every training row. ``candidates`` reports how many were used.
    """
    rows = base_model_rows(spark, folder)
    train, test = _train(rows), _test(rows)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("cost").alias("mean"),
                      *[(F.max(F.col(f).cast("double")) - F.min(F.col(f).cast("double"))).alias(f)
                        for f in BASE_FEATURES]).first()
    pred = neighbours_within_reach(test, train, k, stats["n"], [stats[f] or 0.0 for f in BASE_FEATURES])
    joined = test.join(pred, KEYS, "left")
    prediction = F.coalesce(F.col("nn_mean"), F.lit(stats["mean"]))
    return joined.select(*KEYS, "cost", prediction.alias("prediction"),
                         (F.col("cost") - prediction).alias("residual"),
                         F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


# ---------------------------------------------------------------- kernel model

def kernel_predictions(rows: DataFrame, c: float = 1.0, tube: float = 0.1) -> DataFrame:
    is_train = ~F.col("is_test")
    inputs = [f"x_{f}" for f in BASE_FEATURES]
    scaled = standard_scale(rows.select("*", *[F.col(f).alias(x) for f, x in zip(BASE_FEATURES, inputs)]),
                            inputs, is_train)
    label_mean, label_std = fit_moments(rows.where(is_train), ["cost"])["cost"]
    label_std = label_std or 1.0
    scaled = scaled.withColumn("label_scaled", (F.col("cost") - F.lit(label_mean)) / F.lit(label_std))
    model = fit_kernel_model(scaled.where(is_train), inputs, "label_scaled", gamma=1.0 / len(inputs), c=c, tube=tube)
    scored = model.predict(scaled.where(F.col("is_test")), "pred_scaled")
    return _predictions(scored, F.col("pred_scaled") * F.lit(label_std) + F.lit(label_mean))


def kernel_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """RBF kernel regression of cost (random Fourier features), scored on held-out rows."""
    return kernel_predictions(base_model_rows(spark, folder))


# ---------------------------------------------------------------- trees

def _fit_predict(estimator, rows: DataFrame, features=BASE_FEATURES) -> DataFrame:
    data = assemble(rows, features)
    model = estimator.fit(data.where(~F.col("is_test")))
    return _predictions(model.transform(data.where(F.col("is_test"))), F.col("prediction"))


def tree_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """One regression tree of depth at most 10."""
    return _fit_predict(trees.decision_tree(10), base_model_rows(spark, folder))


def boosted_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees: 100 rounds, rate 0.1, 70% of rows per round, depth at most 6."""
    return _fit_predict(trees.boosted_trees(100, 0.1, 6, 0.7, 1.0), base_model_rows(spark, folder))


def forest_settings(spark, rows, leaves, tree_counts, depths, key=KEYS):
    """Five-fold MAE of every forest setting, the best setting, and its predictions for the test rows.

    Settings are (leaf size, tree count, depth). The lowest MAE is best (ties: smaller
    depth, leaf, tree count); test rows have no part in the choice.
    """
    columns = list(dict.fromkeys([*key, *BASE_FEATURES, "cost", "fold"]))
    found = materialize(unseen_forest_predictions(rows.select(columns), BASE_FEATURES, "cost", "fold",
                                                  leaves, tree_counts, depths), spark, "forest_predictions")
    setting = ["min_leaf", "trees", "max_depth"]
    errors = (found.where(F.col("fold").isNotNull()).groupBy("fold", *setting)
              .agg(F.avg(F.abs(F.col("cost") - F.col("prediction"))).alias("mae"))
              .groupBy(setting).agg(F.avg("mae").alias("mae")).collect())
    cv = {(r["min_leaf"], r["trees"], r["max_depth"]): r["mae"] for r in errors}
    best = min(cv, key=lambda k: (cv[k], k[2], k[0], k[1]))
    chosen = found.where(F.col("fold").isNull() & (F.struct(*setting) == F.struct(*map(F.lit, best))))
    return cv, best, _predictions(chosen, F.col("prediction"), key)


def forest_grid(spark, rows):
    """Scores of the 51 forests of 500 trees and the test predictions of the best one."""
    cv, best, pred = forest_settings(spark, rows, [1, 2, 3], [500], list(range(3, 20)))
    test_mae = evaluation.absolute_error(pred).first()["mae"]
    out = [(k[0], k[2], float(cv[k]), k == best, float(test_mae) if k == best and test_mae is not None else None)
           for k in sorted(cv)]
    frame = spark.createDataFrame(out, "min_leaf int, max_depth int, cv_mae double, best boolean, "
                                       "test_mae double")
    return frame, pred


def forest_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """A 500-tree random forest tuned over leaf size 1-3 and depth 3-19 by five-fold MAE."""
    return forest_grid(spark, base_model_rows(spark, folder))[0]


def boosted_grid(spark, rows, rounds: int = 100):
    """Scores of 21 boosted candidates and the test predictions of the best one."""
    settings = [(rate, depth) for rate in (0.01, 0.05, 0.1) for depth in range(3, 10)]
    folds = [*range(FOLDS), -1]
    model = boost_together(_train(rows), BASE_FEATURES, "cost", "fold",
                           [Candidate(rate, depth, fold) for fold in folds for rate, depth in settings], rounds)
    inputs = [F.col(f).cast("double").alias(f) for f in BASE_FEATURES]
    scored = model.predict(_train(rows).select(*inputs, F.col("cost").cast("double").alias("cost"), "fold"), "all")
    own = F.posexplode(F.slice("all", F.col("fold") * len(settings) + 1, len(settings))).alias("candidate", "prediction")
    errors = (scored.select("fold", "cost", own).groupBy("candidate", "fold")
              .agg(F.avg(F.abs(F.col("cost") - F.col("prediction"))).alias("mae"))
              .groupBy("candidate").agg(F.avg("mae").alias("mae")).collect())
    mae = {r["candidate"]: r["mae"] for r in errors}
    best = min(mae, key=lambda i: (mae[i], *settings[i]))
    ids = [F.col(k).alias(f"key_{k}") for k in KEYS]
    tested = model.predict(_test(rows).select(*ids, *inputs, "cost"), "all").select(
        *[F.col(f"key_{k}").alias(k) for k in KEYS], "cost", F.element_at("all", FOLDS * len(settings) + best + 1).alias("p"))
    pred = _predictions(tested, F.col("p"))
    test_mae = evaluation.absolute_error(pred).first()["mae"]
    out = [(*settings[i], float(mae[i]), i == best, float(test_mae) if i == best and test_mae is not None else None)
           for i in sorted(mae)]
    return spark.createDataFrame(out, "learning_rate double, max_depth int, cv_mae double, best boolean, test_mae double"), pred


def boosted_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (100 rounds, 30% of features) tuned over rate and depth by five-fold MAE."""
    return boosted_grid(spark, base_model_rows(spark, folder))[0]


# ---------------------------------------------------------------- comparisons

def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The eight base models scored on the same held-out rows."""
    rows = base_model_rows(spark, folder)
    knn = knn_grid(rows).where("best").first()
    preds = {
        "linear": linear_predictions(rows),
        "knn_15": _knn_test_predictions(rows, 15),
        "knn_tuned": _knn_test_predictions(rows, knn["k"]),
        "kernel": kernel_predictions(rows),
        "tree": _fit_predict(trees.decision_tree(10), rows),
        "forest_tuned": forest_grid(spark, rows)[1],
        "boosted": _fit_predict(trees.boosted_trees(100, 0.1, 6, 0.7, 1.0), rows),
        "boosted_tuned": boosted_grid(spark, rows)[1],
    }
    stacked = reduce(DataFrame.unionByName,
                     [p.withColumn("model", F.lit(name)) for name, p in preds.items()])
    scores = evaluation.error_scores(stacked, ["model"])
    rank = F.row_number().over(Window.orderBy("mae", "model")).cast("int")
    return scores.select("model", "mae", "mae_pct", "mse", "rmse", "mse_pct", rank.alias("rank"))


def coarse_grain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Linear fit and a tuned forest on technology-month totals."""
    monthly = monthly_totals(LedgerChain(spark, folder).training)
    rows = materialize(assign_split(monthly, "technology", "month", FOLDS), spark, "coarse_rows").persist()
    linear = _predictions(_test(rows), fit_least_squares(_train(rows), BASE_FEATURES, "cost").predict(),
                          ["month", "technology"])
    lin = evaluation.absolute_error(linear).first()
    _, best, forest = forest_settings(spark, rows, list(range(1, 10)), [100, 150, 200], [2, 3, 4],
                                      key=["month", "technology"])
    fr = evaluation.absolute_error(forest).first()
    best = {"minInstancesPerNode": best[0], "numTrees": best[1], "maxDepth": best[2]}
    out = [
        ("linear", lin["rows"], lin["mae"], lin["mae_pct"], None, None, None),
        ("forest", fr["rows"], fr["mae"], fr["mae_pct"], best["minInstancesPerNode"], best["maxDepth"],
         best["numTrees"]),
    ]
    return spark.createDataFrame(out, "model string, test_rows long, mae double, mae_pct long, "
                                      "min_leaf int, max_depth int, trees int")


def competitor_margin_estimate(spark: SparkSession, folder: str, estimates_path: str | None = None) -> DataFrame:
    """Costs and margins of other companies estimated from their production.

    A boosted cost model is trained on the studied company's training rows only and
    applied to the competitors' unit-months with production; the estimates are written
    as a table and returned.
    """
    p = LedgerChain(spark, folder)
    rows = base_model_rows(spark, folder, p)
    model = trees.boosted_trees(100, 0.1, 6, 0.7, 1.0).fit(assemble(_train(rows), BASE_FEATURES))
    keys = ["month", "unit", "company", "technology"]
    production = (
        p.energy.where(F.col("company").isin(*COMPETITORS) & ~F.col("technology").isin(*PUMPED_STORAGE))
        .groupBy(*keys).agg(F.sum("value").alias("mwh"))
        .where(F.col("mwh") > 0)
    )
    revenue = (
        p.amounts.where(F.col("company").isin(*COMPETITORS))
        .groupBy(*keys).agg(F.sum("value").alias("euros"))
    )
    units = production.join(revenue, keys, "left").select(
        *keys, F.col("mwh").cast("double").alias("power_mwh"),
        F.coalesce(F.col("euros"), F.lit(0)).cast("double").alias("revenue"),
        technology_number(F.col("technology")).alias("num_tech"),
    )
    scored = model.transform(assemble(units, BASE_FEATURES))
    out = scored.select(*keys, "power_mwh", "revenue", F.col("prediction").alias("estimated_cost"),
                        (F.col("revenue") + F.col("prediction")).alias("estimated_margin"))
    path = estimates_path or work_path(spark, "competitor_estimates")
    out.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- forecast models

def scaled_rows(spark: SparkSession, folder: str, drop: DataFrame | None = None,
                chain: LedgerChain | None = None) -> DataFrame:
    """forecast_features with split, scaled on training rows; ``drop`` removes rows by key first."""
    features = (chain or LedgerChain(spark, folder)).forecast
    if drop is not None:
        features = features.join(drop.select(*KEYS), KEYS, "left_anti")
    split = assign_split(features, "unit", "month", FOLDS)
    scaled = standard_scale(split, FORECAST_FEATURES, ~F.col("is_test"))
    return scaled.select(*KEYS, "is_test", "fold", *FORECAST_FEATURES, "cost")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen forecast features standardised with training-row statistics."""
    return scaled_rows(spark, folder)


FINAL_BOOSTER = dict(rounds=100, learning_rate=0.1, max_depth=6, subsample=0.7, feature_share=1.0)


def _final_fit(rows: DataFrame):
    data = assemble(rows, FORECAST_FEATURES)
    model = trees.boosted_trees(**FINAL_BOOSTER).fit(data.where(~F.col("is_test")))
    pred = _predictions(model.transform(data.where(F.col("is_test"))), F.col("prediction"))
    return model, pred


def final_boosted_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The final booster on scaled features; the fitted model is saved for later scoring."""
    rows = materialize(scaled_rows(spark, folder), spark, "forecast_model_rows").persist()
    model, pred = _final_fit(rows)
    model.write().save(model_path or work_path(spark, "final_boosted_model"))
    return pred


def rolling_forecast(features: DataFrame) -> DataFrame:
    """Predictions of the final booster for each month, from a stored table of forecast features."""
    found = rolling_predictions(features, trees.boosted_trees(**FINAL_BOOSTER), FORECAST_FEATURES, KEYS)
    return found.select(*KEYS, "cost", F.col("cost_lag_1").alias("last_cost"), "training_rows", "prediction",
                        (F.col("cost") - F.col("prediction")).alias("residual"))


def rolling_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of every unit and month as the final model would have forecast it, trained on earlier months only."""
    return rolling_forecast(materialize(LedgerChain(spark, folder).forecast, spark, "forecast_features"))


def fold_scores(rows: DataFrame, estimator, features, parallelism: int = FOLDS) -> list[tuple[int, int, float]]:
    """(fold, rows, mse) of a model trained on the other folds' training rows, folds fitted concurrently."""
    data = assemble(rows.where(~F.col("is_test")), features).persist()

    def one(f):
        model = estimator.copy().fit(data.where(F.col("fold") != f))
        scored = evaluation.squared_error(model.transform(data.where(F.col("fold") == f))).first()
        return f, scored["rows"], scored["mse"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(one, range(FOLDS)))
    data.unpersist()
    return out


def boosted_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold squared error of the final booster's settings on the training rows."""
    rows = materialize(scaled_rows(spark, folder), spark, "forecast_model_rows").persist()
    scores = fold_scores(rows, trees.boosted_trees(**FINAL_BOOSTER), FORECAST_FEATURES)
    return spark.createDataFrame(scores, "fold int, rows long, mse double")


FINAL_GRID = {"stepSize": [0.01, 0.05, 0.11], "maxDepth": list(range(3, 10)),
              "featureSubsetStrategy": ["0.3", "0.6", "0.9", "all"]}


def final_grid(spark, rows, grid=None, rounds: int = 500):
    grid = grid or FINAL_GRID
    data = assemble(rows, FORECAST_FEATURES)
    est = trees.boosted_trees(rounds, 0.1, 6, 0.7, 1.0)
    train = data.where(~F.col("is_test"))
    result = trees.grid_search(est, grid, train, "mse", ["stepSize", "maxDepth", "featureSubsetStrategy"])
    pred = _predictions(result.best_model.transform(data.where(F.col("is_test"))), F.col("prediction"))
    test_mse = evaluation.squared_error(pred).first()["mse"]
    out = []
    for i, c in enumerate(result.candidates):
        s = c["featureSubsetStrategy"]
        out.append((float(c["stepSize"]), int(c["maxDepth"]), 1.0 if s == "all" else float(s),
                    float(result.scores[i]), i == result.best_index,
                    float(test_mse) if i == result.best_index else None))
    return spark.createDataFrame(out, "learning_rate double, max_depth int, feature_share double, "
                                      "cv_mse double, best boolean, test_mse double")


def final_boosted_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """The final booster tuned over rate, depth and feature share by five-fold MSE (500 rounds)."""
    rows = materialize(scaled_rows(spark, folder), spark, "forecast_model_rows").persist()
    return final_grid(spark, rows)


def tuned_vs_untuned(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of the untuned final booster against the best tuned candidate."""
    untuned = boosted_cross_validation(spark, folder).agg(F.avg("mse").alias("m")).first()["m"]
    tuned = final_boosted_grid_search(spark, folder).agg(F.min("cv_mse").alias("m")).first()["m"]
    return spark.createDataFrame([("untuned", untuned, 0.0), ("tuned", tuned, untuned - tuned)],
                                 "setting string, cv_mse double, gain double")


DIAGNOSTIC = {"comment": "diagnostic: rows were removed using held-out residuals"}


def _trimmed_refit(spark: SparkSession, folder: str):
    chain = LedgerChain(spark, folder)
    rows = materialize(scaled_rows(spark, folder, chain=chain), spark, "forecast_model_rows").persist()
    _, before = _final_fit(rows)
    before = materialize(before, spark, "forecast_predictions")
    worst = (before.withColumn("abs_r", F.abs("residual"))
             .orderBy(F.col("abs_r").desc(), "unit", "month").limit(5).select(*KEYS))
    refit_rows = materialize(scaled_rows(spark, folder, drop=worst, chain=chain), spark, "trimmed_rows").persist()
    _, after = _final_fit(refit_rows)
    return rows, before, refit_rows, after


def trim_and_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Removes the five worst-predicted held-out rows, re-splits, rescales and refits.

    The result is a diagnostic that uses held-out residuals; its columns carry that
    note in their metadata.
    """
    rows, before, refit_rows, after = _trimmed_refit(spark, folder)
    b = evaluation.squared_error(before).first()
    a = evaluation.squared_error(after).first()
    out = spark.createDataFrame(
        [(rows.count(), refit_rows.count(), a["rows"], b["mse"], a["mse"])],
        "rows_before long, rows_after long, test_rows_after long, mse_before double, mse_after double")
    return out.select(*[F.col(c).alias(c, metadata=DIAGNOSTIC) for c in out.columns])


def trimmed_error(spark: SparkSession, folder: str, factor: float = 1e7) -> DataFrame:
    """The refitted model's held-out residuals without the most negative one."""
    _, _, _, after = _trimmed_refit(spark, folder)
    return evaluation.trimmed_error(after, factor)
