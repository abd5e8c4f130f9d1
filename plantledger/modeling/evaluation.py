"""Error summaries of held-out predictions, computed as Spark aggregations.

Predictions are DataFrames with ``cost`` (actual) and ``prediction``. Scores are
positive and lower is better; percentages are rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.operators.stats import histogram


def with_residual(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("residual", F.col("cost") - F.col("prediction"))


def absolute_error(predictions: DataFrame) -> DataFrame:
    """rows, mae, mean_cost and mae_pct = 100 * mae / |mean_cost|."""
    err = F.abs(F.col("cost") - F.col("prediction"))
    s = predictions.agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mae"),
                        F.avg("cost").alias("mean_cost"))
    pct = F.when(F.col("mean_cost") != 0, F.bround(100 * F.col("mae") / F.abs(F.col("mean_cost")), 0))
    return s.select(F.col("rows").cast("long"), "mae", "mean_cost", pct.cast("long").alias("mae_pct"))


def squared_error(predictions: DataFrame) -> DataFrame:
    """rows, mse, rmse, mean_cost and mse_pct = 100 * mse / mean_cost^2."""
    r = F.col("cost") - F.col("prediction")
    s = predictions.agg(F.count(F.lit(1)).alias("rows"), F.avg(r * r).alias("mse"),
                        F.avg("cost").alias("mean_cost"))
    pct = F.when(F.col("mean_cost") != 0,
                 F.bround(100 * F.col("mse") / (F.col("mean_cost") * F.col("mean_cost")), 0))
    return s.select(F.col("rows").cast("long"), "mse", F.sqrt("mse").alias("rmse"), "mean_cost",
                    pct.cast("long").alias("mse_pct"))


def error_scores(predictions: DataFrame, group=None) -> DataFrame:
    """mae, mae_pct, mse, rmse and mse_pct per group (or overall) in one aggregation."""
    group = list(group or [])
    r = F.col("cost") - F.col("prediction")
    s = (predictions.groupBy(*group) if group else predictions.groupBy()).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(r)).alias("mae"), F.avg(r * r).alias("mse"),
        F.avg("cost").alias("mean_cost"))
    mean = F.col("mean_cost")
    return s.select(
        *group, F.col("rows").cast("long"), "mae",
        F.when(mean != 0, F.bround(100 * F.col("mae") / F.abs(mean), 0)).cast("long").alias("mae_pct"),
        "mse", F.sqrt("mse").alias("rmse"),
        F.when(mean != 0, F.bround(100 * F.col("mse") / (mean * mean), 0)).cast("long").alias("mse_pct"),
    )


def residual_histogram(predictions: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(with_residual(predictions), "residual", bins)


def trimmed_error(predictions: DataFrame, factor: float = 1e7) -> DataFrame:
    """Drops the most negative residual (ties: unit, month) and scores the rest.

    trimmed_rmse is the root mean square of the remaining residuals; score is the root
    of their sum of squares times ``factor`` over the squared mean cost of all the test
    rows, rounded half to even.
    """
    rows = predictions.select("unit", "month", "cost", (F.col("cost") - F.col("prediction")).alias("residual"))
    order = [F.col("residual").asc_nulls_last(), "unit", "month"]
    dropped = rows.orderBy(*order).limit(1)
    place = F.struct("residual", "unit", "month")
    worst = dropped.select(place.alias("worst"), F.col("unit").alias("dropped_unit"),
                           F.col("month").cast("int").alias("dropped_month"))
    marked = rows.join(F.broadcast(worst))
    rest = place != F.col("worst")
    s = marked.groupBy("dropped_unit", "dropped_month").agg(
        F.count_if(rest).alias("rows"), F.sum(F.when(rest, F.col("residual") ** 2)).alias("ss"),
        F.avg("cost").alias("mean_cost"))
    return s.select(
        "dropped_unit", "dropped_month", F.col("rows").cast("long"),
        F.when(F.col("rows") > 0, F.sqrt(F.col("ss") / F.col("rows"))).alias("trimmed_rmse"),
        F.bround(F.sqrt(F.coalesce("ss", F.lit(0.0))) * F.lit(factor) / (F.col("mean_cost") ** 2), 0)
        .cast("long").alias("score"),
    )
