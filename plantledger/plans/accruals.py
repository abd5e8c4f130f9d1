"""Costs in the months that caused them, and how they follow production."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from plantledger.catalog import ConceptCatalog
from plantledger.functions.numbers import LEDGER_DECIMAL, sum_columns


def accrued_costs(costs: DataFrame, energy: DataFrame) -> DataFrame:
    """Accounting costs spread over the months they cover, in proportion to the unit's production.

    A cost covers its own month and the months of that year that its series skipped
    before it. Months without production, or with a negative sum, get nothing, unless all
    covered months are such; then each gets the same. ``booked_month`` keeps the month of
    the accounting row.
    """
    year = F.floor(F.col("month") / 100).cast("int")
    series = Window.partitionBy("unit", "node", "concept", year).orderBy("month")
    before = F.coalesce(F.lag("month").over(series), year * 100)
    covered = costs.withColumn("before", before).select(
        "unit", "node", "concept", F.col("month").alias("booked_month"), "company", "technology", "area",
        F.col("value").cast("double").alias("booked"), F.explode(F.sequence(F.col("before") + 1, F.col("month"))).alias("month"))
    produced = energy.groupBy("month", "unit").agg(F.greatest(F.sum("value"), F.lit(0)).cast("double").alias("mwh"))
    one_cost = Window.partitionBy("unit", "node", "concept", "booked_month")
    mwh = F.coalesce("mwh", F.lit(0.0))
    share = F.when(F.sum(mwh).over(one_cost) > 0, mwh / F.sum(mwh).over(one_cost)).otherwise(1 / F.count("*").over(one_cost))
    return covered.join(produced, ["month", "unit"], "left").select(
        "month", "unit", "node", "concept", "booked_month", "company", "technology", "area", (F.col("booked") * share).alias("value"))


def cost_structure(table: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """Fixed monthly cost and cost per MWh of each technology and cost concept, by least squares.

    ``table`` is the wide model table; missing costs and production count as 0. Concept
    'total' is the sum of all cost concepts. A concept that a technology never books has
    no row. With constant production the whole cost is fixed.
    """
    entries = [F.struct(F.lit(code).alias("concept"), F.col(column).cast(LEDGER_DECIMAL).alias("cost"))
               for code, column in zip(catalog.cost, catalog.cost_columns)]
    total = F.struct(F.lit("total").alias("concept"), sum_columns(catalog.cost_columns, LEDGER_DECIMAL).alias("cost"))
    rows = table.select("technology", F.coalesce("power_mwh", F.lit(0)).cast("double").alias("mwh"),
                        F.explode(F.array(*entries, total)).alias("entry")).select("technology", "mwh", "entry.*")
    cost, mwh = F.coalesce("cost", F.lit(0)).cast("double"), F.col("mwh")
    moves, varies = F.min(mwh) < F.max(mwh), F.min(cost) < F.max(cost)
    return rows.groupBy("technology", "concept").agg(
        F.count("*").alias("plant_months"),
        F.when(moves, F.regr_intercept(cost, mwh)).otherwise(F.avg(cost)).alias("fixed_cost"),
        F.when(moves, F.regr_slope(cost, mwh)).alias("cost_per_mwh"),
        F.when(moves & varies, F.regr_r2(cost, mwh)).alias("r2"),
        F.count("cost").alias("booked"),
    ).where("booked > 0").drop("booked")
