"""The integrated monthly ledger and the wide model table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.catalog import DEFAULT_AREA, STUDIED_COMPANY, ConceptCatalog
from plantledger.functions.numbers import LEDGER_DECIMAL, sum_columns, truncate_to_integer

LEDGER_COLUMNS = ["month", "unit", "technology", "company", "area", "concept", "value"]
MODEL_KEYS = ["month", "unit", "technology"]


def unit_area_lookup(accounting: DataFrame, amounts: DataFrame, waste: DataFrame,
                     default_area: str = DEFAULT_AREA) -> DataFrame:
    """One area per production unit of any source.

    The largest non-null area of the unit's accounting and waste rows in binary string
    order ('PORTUGAL' wins over 'ESPAÑA'), or the default area when the unit has none;
    settlement rows carry no area but still list their units.
    """
    units = (
        accounting.select("unit", "area")
        .unionByName(waste.select("unit", "area"))
        .unionByName(amounts.select("unit", F.lit(None).cast("string").alias("area")))
    )
    return units.groupBy("unit").agg(
        F.coalesce(F.max("area"), F.lit(default_area)).alias("area")
    )


def stack_sources(accounting: DataFrame, amounts: DataFrame, waste: DataFrame) -> DataFrame:
    """The three sources stacked as ledger rows; markets become concepts, waste values decimals."""
    return (
        accounting.select("month", "unit", "technology", "company", "concept",
                          F.col("value").cast(LEDGER_DECIMAL).alias("value"))
        .unionByName(amounts.select("month", "unit", "technology", "company",
                                    F.col("market").alias("concept"),
                                    F.col("value").cast(LEDGER_DECIMAL).alias("value")))
        .unionByName(waste.select("month", "unit", "technology", "company", "concept",
                                  F.col("value").cast(LEDGER_DECIMAL).alias("value")))
    )


def integrated_ledger(accounting: DataFrame, amounts: DataFrame, waste: DataFrame,
                      company: str = STUDIED_COMPANY) -> DataFrame:
    """Settled euros, accounting costs and waste costs in one monthly ledger of one company.

    Every source row gives one ledger row (keys repeat). The area comes from the unit
    lookup built over all companies, before the company filter, and the plan fails if a
    row is left without one.
    """
    lookup = unit_area_lookup(accounting, amounts, waste)
    stacked = stack_sources(accounting, amounts, waste)
    joined = stacked.join(lookup, "unit", "left").where(F.col("company") == company)
    checked_area = F.when(
        F.col("area").isNull(), F.raise_error(F.lit("ledger row without an area"))
    ).otherwise(F.col("area"))
    return joined.select(
        "month", "unit", "technology", "company", checked_area.alias("area"), "concept", "value"
    )


def control_total(ledger: DataFrame) -> DataFrame:
    """Rows, exact total, total of values truncated to whole euros, and negative rows."""
    return ledger.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("value").cast(LEDGER_DECIMAL).alias("total"),
        F.coalesce(F.sum(truncate_to_integer("value")), F.lit(0)).cast("long").alias("whole_euros"),
        F.count_if(F.col("value") < 0).cast("long").alias("negative_rows"),
    )


def compare_control_total(totals: DataFrame, expected) -> DataFrame:
    """Expected figure, actual exact total and their difference."""
    exp = F.lit(str(expected)).cast(LEDGER_DECIMAL)
    return totals.select(exp.alias("expected"), F.col("total").alias("actual"),
                         (F.col("total") - exp).alias("difference"))


def production_by_unit(energy: DataFrame, company: str = STUDIED_COMPANY) -> DataFrame:
    """MWh of one company summed over markets per month, unit and technology."""
    return (
        energy.where(F.col("company") == company)
        .groupBy(*MODEL_KEYS)
        .agg(F.sum("value").cast("decimal(38,3)").alias("power_mwh"))
    )


def model_table(ledger: DataFrame, energy: DataFrame, catalog: ConceptCatalog,
                company: str = STUDIED_COMPANY) -> DataFrame:
    """Wide monthly table per unit and technology: one column per modelled concept, plus MWh.

    One aggregation sums each concept's values into its column (null when the concept
    has no row); rows with other or null concepts still create their row. Production
    is aggregated before it is joined, so the join sees one row per key on each side.
    """
    concept = F.col("concept")
    cells = [
        F.sum(F.when(concept == c, F.col("value"))).cast(LEDGER_DECIMAL).alias(catalog.column(c))
        for c in catalog.modelled
    ]
    wide = ledger.groupBy(*MODEL_KEYS).agg(*cells)
    return wide.join(production_by_unit(energy, company), MODEL_KEYS, "left")


def model_table_total(table: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """Non-null concept cells and their exact sum."""
    cols = catalog.modelled_columns
    return table.agg(
        F.sum(sum_columns([F.col(c).isNotNull().cast("long") for c in cols])).cast("long").alias("rows"),
        F.sum(sum_columns(cols, LEDGER_DECIMAL)).cast(LEDGER_DECIMAL).alias("total"),
    )


def stage_total(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.sum(F.col("value").cast(LEDGER_DECIMAL)).cast(LEDGER_DECIMAL).alias("total")) \
             .select(F.lit(stage).alias("stage"), "rows",
                     F.coalesce("total", F.lit(0).cast(LEDGER_DECIMAL)).alias("total"))


def reconciliation(amounts: DataFrame, accounting: DataFrame, waste: DataFrame,
                   ledger: DataFrame, table: DataFrame, catalog: ConceptCatalog,
                   company: str = STUDIED_COMPANY) -> DataFrame:
    """Row counts and exact totals of one company at each ledger stage."""
    of = F.col("company") == company
    modelled = model_table_total(table, catalog).select(
        F.lit("model_table").alias("stage"), "rows",
        F.coalesce("total", F.lit(0).cast(LEDGER_DECIMAL)).alias("total"))
    return (
        stage_total(amounts.where(of), "settlement_amounts")
        .unionByName(stage_total(accounting.where(of), "accounting_costs"))
        .unionByName(stage_total(waste.where(of), "waste_costs"))
        .unionByName(stage_total(ledger, "integrated_ledger"))
        .unionByName(modelled)
    )


def unmodelled_stage(ledger: DataFrame, catalog: ConceptCatalog) -> DataFrame:
    """Rows and total of ledger rows whose concept is null or outside the modelled concepts."""
    outside = F.col("concept").isNull() | ~F.col("concept").isin(*catalog.modelled)
    return stage_total(ledger.where(outside), "unmodelled")


def check_reconciliation(rows) -> None:
    """Raise when money is not conserved between the stages (rows include 'unmodelled')."""
    totals = {r["stage"]: r["total"] for r in rows}
    sources = totals["settlement_amounts"] + totals["accounting_costs"] + totals["waste_costs"]
    if sources != totals["integrated_ledger"]:
        raise AssertionError(
            f"integrated ledger total {totals['integrated_ledger']} differs from its sources {sources}")
    modelled = totals["integrated_ledger"] - totals["unmodelled"]
    if modelled != totals["model_table"]:
        raise AssertionError(
            f"wide table total {totals['model_table']} differs from the ledger's modelled total {modelled}")
