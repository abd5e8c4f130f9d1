"""Cost sources of the ledger: nuclear-waste workbook rows and year-to-date accounting balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.catalog import AREA_PORTUGAL, DEFAULT_AREA, EUROS, STUDIED_COMPANY, TECHNOLOGIES
from plantledger.functions.dates import month_key
from plantledger.functions.numbers import parse_decimal
from plantledger.operators.relational import nonblank, recode_area, without_denied
from plantledger.operators.timeseries import deaccumulate

WASTE_TECHNOLOGY = "NC"


def waste_costs(entries: DataFrame, company: str = STUDIED_COMPANY, area: str = DEFAULT_AREA) -> DataFrame:
    """Nuclear-waste workbook rows as negative monthly euro cost rows, one per kept row.

    Keeps euro rows with a non-zero amount and a real ``dd/MM/yyyy`` period; quantities
    in kilograms or cubic metres are dropped. Rows are not aggregated, so a row pasted
    twice in a workbook appears twice.
    """
    period = F.try_to_date(F.col("fc_periodo"), "dd/MM/yyyy")
    return (
        entries.where(
            (F.col("id_unidad") == EUROS) & F.col("valor").isNotNull() & (F.col("valor") != 0)
        )
        .withColumn("period", period)
        .where(F.col("period").isNotNull())
        .select(
            month_key("period").alias("month"),
            F.col("id_nodo").alias("unit"),
            F.lit(WASTE_TECHNOLOGY).alias("technology"),
            F.lit(company).alias("company"),
            F.lit(area).alias("area"),
            F.col("id_cuenta").alias("concept"),
            (-F.col("valor").cast("double")).alias("value"),
            F.lit(EUROS).alias("measure"),
        )
    )


def _balances(raw: DataFrame) -> DataFrame:
    return raw.withColumn("amount", parse_decimal("valor"))


def accounting_costs(raw: DataFrame, denied: DataFrame | None, technologies=TECHNOLOGIES) -> DataFrame:
    """Year-to-date accounting balances -> monthly cost movements per unit, node and concept.

    Rows without a unit or a readable value, of other technologies or of a denied
    concept are dropped (a missing concept is kept). Balances of a month, unit, node and
    concept are summed, then each series is de-accumulated within its calendar year.
    The sign is left as booked: costs negative, credits positive.
    """
    kept = without_denied(_balances(raw), "id_concepto_ctrl", denied).where(
        nonblank("id_upr")
        & F.col("amount").isNotNull()
        & F.col("id_tecnologia").isin(*technologies)
    )
    series = ["unit", "node", "concept"]
    balances = (
        kept.select(
            F.col("version").cast("int").alias("month"),
            F.col("id_upr").alias("unit"),
            F.col("id_e4e_nodo").alias("node"),
            F.col("id_concepto_ctrl").alias("concept"),
            F.col("id_grupo_empresarial").alias("company"),
            F.col("id_tecnologia").alias("technology"),
            recode_area("id_area_sistema", AREA_PORTUGAL, DEFAULT_AREA).alias("area"),
            F.col("id_unidad").alias("measure"),
            "amount",
        )
        .groupBy("month", *series)
        .agg(
            F.sum("amount").alias("balance"),
            F.max("company").alias("company"),
            F.max("technology").alias("technology"),
            F.max("area").alias("area"),
            F.max("measure").alias("measure"),
        )
    )
    moved = deaccumulate(balances, series, value="balance", out="value")
    return moved.select(
        "month", "unit", "node", "concept", "company", "technology", "area",
        F.col("value").cast("decimal(38,6)").alias("value"), "measure",
    )


def balance_quarantine(raw: DataFrame) -> DataFrame:
    """Balance rows the cost job cannot use: no unit ('unit') or an unreadable value ('value')."""
    b = _balances(raw)
    unit_missing = ~nonblank("id_upr")
    return b.where(unit_missing | F.col("amount").isNull()).select(
        F.col("version").cast("int").alias("version"),
        "id_upr", "id_e4e_nodo", "id_concepto_ctrl", "valor",
        F.when(unit_missing, F.lit("unit")).otherwise(F.lit("value")).alias("reason"),
    )


def balance_gaps(raw: DataFrame, denied: DataFrame | None, technologies=TECHNOLOGIES) -> DataFrame:
    """Per balance series and year: first and last month present and the months missing between.

    Uses the rows the accounting job keeps. A missing month inside a year is folded
    into the next month present when balances are de-accumulated.
    """
    kept = without_denied(_balances(raw), "id_concepto_ctrl", denied).where(
        nonblank("id_upr") & F.col("amount").isNotNull() & F.col("id_tecnologia").isin(*technologies)
    )
    months = kept.select(
        F.col("id_upr").alias("unit"), F.col("id_e4e_nodo").alias("node"),
        F.col("id_concepto_ctrl").alias("concept"), F.col("version").cast("int").alias("month"),
    ).distinct()
    return (
        months.groupBy("unit", "node", "concept", F.floor(F.col("month") / 100).cast("int").alias("year"))
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
             F.count(F.lit(1)).alias("months_present"))
        .withColumn("months_missing",
                    (F.col("last_month") - F.col("first_month") + 1 - F.col("months_present")).cast("long"))
    )
