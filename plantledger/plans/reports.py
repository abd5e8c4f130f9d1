"""Report tables for dashboards, built on the wide model table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plantledger.catalog import ConceptCatalog
from plantledger.functions.dates import split_month_key
from plantledger.functions.numbers import LEDGER_DECIMAL, sum_columns

#: The columns that each level of the margin report keeps apart.
REPORT_LEVELS = {"company": [], "area": ["area"], "technology": ["technology"], "unit": ["area", "technology", "unit"]}


def margin_report(table: DataFrame, areas: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """Revenue, cost, margin and production for every level of ``REPORT_LEVELS``, by month and by year.

    Revenue sums the market concepts and costs the cost concepts, missing values as 0. The
    row of a whole year has no month. Amounts for each MWh are null without production.
    All levels and periods come from one aggregation over grouping sets.
    """
    year, _ = split_month_key("month")
    groups = ["area", "technology", "unit", "year", "month"]
    rows = table.join(areas, "unit", "left").select(
        "area", "technology", "unit", year.alias("year"), "month",
        sum_columns([catalog.column(c) for c in catalog.market], LEDGER_DECIMAL).alias("revenue"),
        sum_columns(catalog.cost_columns, LEDGER_DECIMAL).alias("costs"),
        F.coalesce("power_mwh", F.lit(0)).alias("power_mwh"))
    sets = [[*level, *period] for level in REPORT_LEVELS.values() for period in (["year"], ["year", "month"])]
    apart = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in ("area", "technology", "unit")])
    level = F.coalesce(*[F.when(apart == ",".join(held), F.lit(name)) for name, held in REPORT_LEVELS.items()])
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], *groups).agg(
        level.alias("level"), F.sum("revenue").cast(LEDGER_DECIMAL).alias("revenue"),
        F.sum("costs").cast(LEDGER_DECIMAL).alias("costs"), F.sum("power_mwh").cast("decimal(38,3)").alias("power_mwh"))
    totals = totals.withColumn("margin", (F.col("revenue") + F.col("costs")).cast(LEDGER_DECIMAL))

    def per_mwh(amount: str) -> Column:
        produced = F.when(F.col("power_mwh") != 0, F.col("power_mwh").cast("double"))
        return F.col(amount).cast("double") / produced

    return totals.select("level", *groups, "revenue", "costs", "margin", "power_mwh", per_mwh("revenue").alias("unit_revenue"),
                         per_mwh("costs").alias("unit_cost"), per_mwh("margin").alias("unit_margin"))
