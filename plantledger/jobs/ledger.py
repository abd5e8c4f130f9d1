"""Ledger jobs: cost sources, the integrated ledger, the wide model table and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantledger.catalog import STUDIED_COMPANY
from plantledger.jobs.chain import LedgerChain
from plantledger.operators.relational import sample_rows
from plantledger.operators.stats import correlation_long, describe_numeric
from plantledger.plans import accruals, costs, ledger as plan, margins, outlook, reports
from plantledger.session import materialize, work_path
from plantledger.sources.tables import LedgerInputs


def waste_costs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Nuclear-waste rows as negative monthly euro cost rows; stored as a table."""
    return materialize(LedgerChain(spark, folder).waste, spark, "waste_costs", path)


def accounting_costs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Monthly cost movements per unit, node and concept from year-to-date balances; stored as a table."""
    inputs = LedgerInputs(spark, folder)
    return materialize(costs.accounting_costs(inputs.cost_balances(), inputs.denied()), spark, "accounting_costs", path)


def balance_quarantine(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Writes the balance rows the cost job cannot use to their own table and returns them."""
    path = quarantine_path or work_path(spark, "balance_quarantine")
    costs.balance_quarantine(LedgerInputs(spark, folder).cost_balances()).write.parquet(path)
    return spark.read.parquet(path)


def unit_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One area per production unit."""
    p = LedgerChain(spark, folder)
    return plan.unit_area_lookup(p.accounting, p.amounts, p.waste)


def integrated_ledger(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The studied company's monthly ledger of settled euros, accounting and waste costs; stored as a table."""
    return materialize(LedgerChain(spark, folder).ledger, spark, "integrated_ledger", path)


def ledger_control_total(spark: SparkSession, folder: str, expected=None) -> DataFrame:
    """Rows, exact total, whole-euro total and negative rows of the integrated ledger.

    With ``expected`` (a known figure), returns the expected total, the actual exact
    total and their difference instead.
    """
    totals = plan.control_total(LedgerChain(spark, folder).ledger)
    return totals if expected is None else plan.compare_control_total(totals, expected)


def model_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Wide monthly table per unit and technology with production; stored as a table."""
    return materialize(LedgerChain(spark, folder).model_table, spark, "model_table", path)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the studied company at each stage; raises when money is not conserved."""
    p = LedgerChain(spark, folder)
    stages = plan.reconciliation(p.amounts, p.accounting, p.waste, p.stored_ledger, p.model_table, p.catalog)
    rows = stages.unionByName(plan.unmodelled_stage(p.stored_ledger, p.catalog)).collect()
    plan.check_reconciliation(rows)
    kept = [r for r in rows if r["stage"] != "unmodelled"]
    return spark.createDataFrame(kept, stages.schema)


def production_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the studied company's monthly production per unit."""
    p = LedgerChain(spark, folder)
    return describe_numeric(plan.production_by_unit(p.energy, STUDIED_COMPANY), "power_mwh")


def concept_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between every pair of concept, production and margin columns."""
    p = LedgerChain(spark, folder)
    cols = list(p.catalog.modelled_columns)
    filled = p.stored_model_table.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in cols],
        F.coalesce(F.col("power_mwh"), F.lit(0)).cast("double").alias("power_mwh"),
    )
    filled = filled.withColumn("integral_margin", sum(F.col(c) for c in cols))
    return correlation_long(filled, cols + ["power_mwh", "integral_margin"])


def sample_model_rows(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly n rows of the wide model table."""
    return sample_rows(LedgerChain(spark, folder).model_table, n, seed, ["month", "unit", "technology"])


def integral_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Integral margin per unit and month with production and technology number."""
    return LedgerChain(spark, folder).margins


def margin_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Revenue, cost, margin and production per unit, technology, area and company, by month and year; stored as a table."""
    p = LedgerChain(spark, folder)
    areas = plan.unit_area_lookup(p.accounting, p.amounts, p.waste)
    return materialize(reports.margin_report(p.model_table, areas, p.catalog), spark, "margin_report", path)


def margin_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Margin rows within two standard deviations in production, margin and technology number."""
    return margins.margin_outlier_filter(LedgerChain(spark, folder).margins)


def extreme_margins(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest and three lowest unit-month margins."""
    return margins.extreme_margins(LedgerChain(spark, folder).margins)


def integral_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Integral cost per unit and month with production."""
    return LedgerChain(spark, folder).costs


def cost_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that teach cost from production."""
    return LedgerChain(spark, folder).training


def technology_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Training cost and production per month and technology."""
    return margins.technology_monthly(LedgerChain(spark, folder).training)


def technology_series(spark: SparkSession, folder: str, technology: str = "GN") -> DataFrame:
    """Dated cost and production of one technology per unit."""
    return margins.technology_series(LedgerChain(spark, folder).training, technology)


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen features and the label of the final cost model."""
    return LedgerChain(spark, folder).forecast


def balance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months missing inside each year of each accounting balance series."""
    inputs = LedgerInputs(spark, folder)
    return costs.balance_gaps(inputs.cost_balances(), inputs.denied())


def accrued_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Accounting costs moved from the month they were booked to the months they cover."""
    p = LedgerChain(spark, folder)
    return accruals.accrued_costs(p.accounting, p.energy)


def cost_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed monthly cost and cost per MWh of each technology, by cost concept and in total."""
    p = LedgerChain(spark, folder)
    return accruals.cost_structure(p.model_table, p.catalog)


def margin_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of every plant for the coming year, with a range, next to a trial on the last six months."""
    return outlook.margin_outlook(LedgerChain(spark, folder).margins)
