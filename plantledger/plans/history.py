"""The monthly euro ledger with every value it has had while lines kept arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from plantledger.plans.settlements import LEDGER_KEYS, monthly_totals


def ledger_history(lines: DataFrame) -> DataFrame:
    """One row for each ledger figure and moment at which lines for it were loaded.

    ``lines`` are studied lines. ``valid_from`` is the load time (null, before all others,
    where the stamp can't be read) and ``valid_to`` the next one; ``value`` is the figure
    between them. Lines are summed for each load time before the window, which sees one
    row for each load that touched a figure.
    """
    loads = monthly_totals(lines, by=("loaded_at",)).where("euro_lines > 0")
    order = Window.partitionBy(*LEDGER_KEYS).orderBy(F.col("loaded_at").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select(
        *LEDGER_KEYS, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"),
        F.col("euro_lines").alias("lines"), F.col("euros").alias("change"),
        F.sum("euros").over(so_far).cast("decimal(29,2)").alias("value"))


def ledger_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The euro ledger as it stood at ``moment``, from a table of :func:`ledger_history`."""
    moment = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*LEDGER_KEYS, "value")
