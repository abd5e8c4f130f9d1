"""Margins, costs and model inputs derived from the wide model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.catalog import PUMPED_STORAGE, TECHNOLOGIES, ConceptCatalog, technology_number
from plantledger.functions.dates import month_start, split_month_key
from plantledger.functions.numbers import LEDGER_DECIMAL, sum_columns
from plantledger.operators.relational import numbered_top
from plantledger.operators.stats import zscore_filter
from plantledger.operators.timeseries import lag_exact_month, period_index

KEYS = ["month", "unit", "technology"]


def integral_margin(table: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """All modelled concepts summed per unit and month (missing as 0), with MWh and a technology number."""
    margin = sum_columns(catalog.modelled_columns, LEDGER_DECIMAL)
    return table.select(
        *KEYS,
        technology_number(F.col("technology")).alias("num_tech"),
        F.coalesce(F.col("power_mwh"), F.lit(0)).cast("double").alias("power_mwh"),
        margin.cast("double").alias("integral_margin"),
    )


def margin_outlier_filter(margins: DataFrame, columns=("power_mwh", "integral_margin", "num_tech"),
                          bound: float = 2.0) -> DataFrame:
    """Rows within ``bound`` population standard deviations of the mean in every column."""
    return zscore_filter(margins, list(columns), bound)


def extreme_margins(margins: DataFrame, top: int = 5, bottom: int = 3) -> DataFrame:
    """The ``top`` highest and ``bottom`` lowest margins, ties broken by month then unit."""
    high = numbered_top(margins, top, [F.col("integral_margin").desc(), "month", "unit"], "top")
    low = numbered_top(margins, bottom, [F.col("integral_margin").asc(), "month", "unit"], "bottom")
    return high.unionByName(low)


def integral_costs(table: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """The cost concepts summed per unit and month (missing as 0), with MWh."""
    return table.select(
        *KEYS,
        F.coalesce(F.col("power_mwh"), F.lit(0)).cast("double").alias("power_mwh"),
        sum_columns(catalog.cost_columns, LEDGER_DECIMAL).cast("double").alias("integral_costs"),
    )


def cost_training_set(costs: DataFrame, pumped=PUMPED_STORAGE, bound: float = 2.0) -> DataFrame:
    """Rows that teach cost from production.

    A z-score filter over month, MWh, cost and technology number (fitted on every row,
    pumped storage included) first, then producing months with a negative cost, and no
    pumped storage.
    """
    numbered = costs.withColumn("num_tech", technology_number(F.col("technology")))
    kept = zscore_filter(numbered, ["month", "power_mwh", "integral_costs", "num_tech"], bound)
    return kept.where(
        (F.col("power_mwh") > 0) & (F.col("integral_costs") < 0) & ~F.col("technology").isin(*pumped)
    ).select(*KEYS, "num_tech", "power_mwh", F.col("integral_costs").alias("cost"))


def technology_monthly(training: DataFrame) -> DataFrame:
    """Training cost and MWh summed per month and technology."""
    return training.groupBy("month", "technology", "num_tech").agg(
        F.sum("cost").alias("cost"), F.sum("power_mwh").alias("power_mwh"),
        F.count(F.lit(1)).alias("units"),
    ).select("month", "technology", "num_tech", "cost", "power_mwh", "units")


def technology_series(training: DataFrame, technology: str = "GN") -> DataFrame:
    """Dated cost and MWh of one technology per unit, in time order."""
    return (
        training.where(F.col("technology") == technology)
        .select(month_start("month").alias("month_start"), "unit", "cost", "power_mwh")
        .orderBy("month_start", "unit")
    )


FORECAST_FEATURES = ["power_mwh", "year", "month_of_year", "month_index",
                     "CI", "EB", "GN", "HN", "LN", "NC", "cost_lag_1", "BP", "BX"]


def forecast_features(costs: DataFrame, technologies=TECHNOLOGIES) -> DataFrame:
    """Thirteen features and the label of the final cost model.

    Keeps non-positive costs (pumped storage included), numbers the months present,
    adds one indicator per technology and the cost of the same unit and technology one
    calendar month earlier; rows without that previous month are dropped last.
    """
    kept = costs.where(F.col("integral_costs") <= 0)
    year, month_of_year = split_month_key("month")
    indexed = period_index(kept).select(
        *KEYS, "power_mwh", year.alias("year"), month_of_year.alias("month_of_year"),
        "month_index", F.col("integral_costs").alias("cost"),
        *[(F.col("technology") == t).cast("int").alias(t) for t in technologies],
    )
    lagged = lag_exact_month(indexed, ["unit", "technology"], "cost", lags=1)
    return lagged.where(F.col("cost_lag_1").isNotNull()).select(
        *KEYS, "power_mwh", "year", "month_of_year", "month_index", *technologies,
        "cost_lag_1", "cost",
    )
