"""Validation with a growing training window: every month is predicted from earlier months only."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from plantledger.modeling.features import assemble
from plantledger.session import materialize

#: Training rows that one partition holds.
PARTITION_ROWS = 100_000


def forecast_months(months: list[int], least_history: int) -> list[int]:
    """The months with at least ``least_history`` distinct earlier ones."""
    return sorted(set(months))[least_history:]


def earlier_rows(rows: DataFrame, month: int, count: int, keys: list[str]) -> DataFrame:
    """The rows before a month, laid out by their own content alone.

    Row sampling while a model is fitted depends on how rows are spread and ordered. Here
    later months have no influence on either, so they can't move a prediction.
    """
    parts = 1 + count // PARTITION_ROWS
    return rows.where(F.col("month") < month).repartition(parts, *keys).sortWithinPartitions(*keys)


def rolling_predictions(rows: DataFrame, estimator, features, keys: list[str], least_history: int = 12,
                        parallelism: int = 8) -> DataFrame:
    """``rows`` of every forecast month with ``training_rows`` and the ``prediction`` of its own model.

    ``rows`` is a stored table with an integer ``month``; all models are fitted from it,
    some at a time. Months, of which there are few, are listed on the driver.
    """
    spark = rows.sparkSession
    counts = {r["month"]: r["count"] for r in rows.groupBy("month").count().collect()}

    def forecast(month: int) -> DataFrame:
        known = sum(n for m, n in counts.items() if m < month)
        train = assemble(earlier_rows(rows, month, known, keys), features).persist()
        try:
            model = estimator.copy().fit(train)
        finally:
            train.unpersist()
        scored = model.transform(assemble(rows.where(F.col("month") == month), features))
        scored = scored.select(*rows.columns, F.lit(known).cast("long").alias("training_rows"), "prediction")
        return materialize(scored, spark, f"forecast-{month}")

    months = forecast_months(list(counts), least_history)
    if not months:
        return rows.limit(0).withColumns({"training_rows": F.lit(0).cast("long"), "prediction": F.lit(0.0)})
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(forecast, months))
