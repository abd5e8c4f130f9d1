"""Settlement jobs: monthly euro and energy ledgers and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantledger.jobs.chain import LedgerChain
from plantledger.operators.stats import approx_describe, profile_table
from plantledger.plans import settlements as plan
from plantledger.plans.history import ledger_history
from plantledger.plans.prices import unusual_prices
from plantledger.plans.upsert import MonthlyLedgerStore
from plantledger.session import materialize, work_path
from plantledger.sources.tables import LedgerInputs

AMOUNT_COLUMNS = ["q_v_tot", "q_c_tot", "i_v_tot", "i_c_tot"]


def settlement_amounts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Monthly net euros per unit, company, technology and market; stored as a table."""
    return materialize(LedgerChain(spark, folder).amounts_only, spark, "settlement_amounts", path)


def settlement_energy(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Monthly net MWh per unit, company, technology and market of the settling markets; stored as a table."""
    return materialize(LedgerChain(spark, folder).energy, spark, "settlement_energy", path)


def settled_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Markets of the euro ledger with their months and rows."""
    return plan.settled_markets(LedgerChain(spark, folder).amounts_only)


def settlement_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct technology, company and market codes with their line counts."""
    return plan.code_counts(LedgerInputs(spark, folder).settlements())


def settlement_bad_dates(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Writes lines with an unreadable settlement day to a quarantine table and counts them per text."""
    path = quarantine_path or work_path(spark, "settlement_quarantine")
    plan.bad_date_lines(LedgerInputs(spark, folder).settlements()).write.parquet(path)
    return plan.bad_date_summary(spark.read.parquet(path))


def technology_ranking(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """Technologies ranked by one year's settled euros."""
    return plan.technology_ranking(LedgerChain(spark, folder).amounts_only, year)


def concept_trend(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """One year's monthly euros per market, within a billion euros either way."""
    return plan.concept_trend(LedgerChain(spark, folder).amounts_only, year)


def profile_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type, rows, nulls and distinct values of every settlement column."""
    return profile_table(LedgerInputs(spark, folder).settlements())


def describe_settlements_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts and extremes and approximate quartiles of the four amounts."""
    return approx_describe(LedgerInputs(spark, folder).settlements(), AMOUNT_COLUMNS)


def settlement_preview(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """A small slice of the settlement lines with the named columns."""
    return plan.preview(LedgerInputs(spark, folder).settlements(), n)


LOAD_CUTOFF = dt.datetime(2019, 12, 31, 23, 59, 59)


def settlement_ledger_upsert(spark: SparkSession, folder: str, store_path: str | None = None,
                             cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """Builds the euro ledger from lines loaded up to ``cutoff``, then merges later lines by key.

    The merge is run twice; the second finds nothing new and leaves the ledger as it is.
    """
    store = MonthlyLedgerStore(spark, store_path or work_path(spark, "settlement_ledger"))
    lines = plan.studied_lines(plan.conform_lines(LedgerInputs(spark, folder).settlements()))
    store.build(lines, cutoff)
    store.merge(lines)
    version = store.current_version()
    if store.merge(lines) or store.current_version() != version:
        raise AssertionError("a repeated merge of the same lines changed the ledger")
    return store.read()


def late_settlement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Studied lines and net euros per settlement month and months between the month and the load."""
    lines = plan.studied_lines(plan.conform_lines(LedgerInputs(spark, folder).settlements()))
    return plan.late_lines(lines)


def settlement_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, euros and MWh per settlement day, unit and market, with each row's share of the day's lines."""
    lines = plan.studied_lines(plan.conform_lines(LedgerInputs(spark, folder).settlements()))
    return plan.daily_profile(materialize(plan.daily_sums(lines), spark, "daily_settlements"))


def settlement_ledger_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every value of every monthly euro figure, with the time it held; stored as a table.

    :func:`plantledger.plans.history.ledger_as_of` reads from it the ledger of any moment.
    """
    lines = plan.studied_lines(plan.conform_lines(LedgerInputs(spark, folder).settlements()))
    return materialize(ledger_history(lines), spark, "settlement_ledger_history", path)


def settlement_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement lines whose price is two or more deviations from their market's that month."""
    return unusual_prices(LedgerInputs(spark, folder).settlements())
