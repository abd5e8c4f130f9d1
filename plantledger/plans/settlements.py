"""Daily market settlement lines -> monthly euro and energy ledgers, and their reports.

A settlement line carries money (``i_v_tot`` sold, ``i_c_tot`` bought, already
negative) and energy (``q_v_tot``, ``q_c_tot``) for one day, unit and market. The
ledgers net each line, keep the studied technologies and companies, bucket the day
into a ``yyyyMM`` month and sum exactly per month, unit, company, technology and
market. Both measures come from one scan and one aggregation: the settlement table is
by far the largest input, so it is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantledger.catalog import COMPANIES, EUROS, EXCLUDED_MARKETS, MWH, TECHNOLOGIES
from plantledger.functions.dates import month_key, month_start, parse_dmy_date, parse_dmy_timestamp

LEDGER_KEYS = ["month", "unit", "company", "technology", "market"]

# The settlement columns the jobs name, in the table's order.
SETTLEMENT_COLUMNS = [
    "fc_periodo", "id_upr", "id_sociedad_agente", "id_grupo_empresarial", "id_tecnologia",
    "id_rdlcn", "id_mercado_electrico", "id_grupo", "id_contrato_bilateral",
    "q_v_tot", "q_c_tot", "i_v_tot", "i_c_tot", "fc_extraccion", "fc_carga",
]

SETTLEMENT_SCHEMA = (
    "fc_periodo string, id_upr string, id_sociedad_agente string, id_grupo_empresarial string, "
    "id_tecnologia string, id_rdlcn string, id_mercado_electrico string, id_grupo string, "
    "id_contrato_bilateral string, q_v_tot decimal(18,3), q_c_tot decimal(18,3), "
    "i_v_tot decimal(18,2), i_c_tot decimal(18,2), fc_extraccion string, fc_carga string"
)


def conform_lines(raw: DataFrame) -> DataFrame:
    """Name the columns the ledger uses, read the settlement day and net each line.

    ``net_cents`` and ``net_millis`` are sold plus bought in exact integer cents and
    thousandths of a MWh (the scales of the source decimals), null when either side is
    null. Summing 64-bit integers keeps the aggregation buffers fixed-width and the sums
    exact; ANSI arithmetic fails loudly rather than overflow. ``day`` is null for text
    that is no real day-first date.
    """
    def units(sold: str, bought: str, scale: int):
        return (F.col(sold) * scale).cast("long") + (F.col(bought) * scale).cast("long")

    return raw.select(
        F.col("fc_periodo"),
        F.col("id_upr").alias("unit"),
        F.col("id_grupo_empresarial").alias("company"),
        F.col("id_tecnologia").alias("technology"),
        F.col("id_mercado_electrico").alias("market"),
        units("i_v_tot", "i_c_tot", 100).alias("net_cents"),
        units("q_v_tot", "q_c_tot", 1000).alias("net_millis"),
        parse_dmy_date("fc_periodo").alias("day"),
        parse_dmy_timestamp("fc_carga").alias("loaded_at"),
    )


def studied_lines(lines: DataFrame, technologies=TECHNOLOGIES, companies=COMPANIES,
                  excluded_markets=EXCLUDED_MARKETS) -> DataFrame:
    """Lines of the studied technologies and companies, outside excluded markets.

    ``month`` is null for a line whose day cannot be read; such lines are dropped after
    the monthly aggregation (see :func:`monthly_totals`), so the day is parsed once per
    line instead of once for the filter and again for the month.
    """
    return lines.where(
        F.col("technology").isin(*technologies)
        & F.col("company").isin(*companies)
        & ~F.col("market").isin(*excluded_markets)
    ).withColumn("month", month_key("day"))


def _nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def monthly_totals(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Both measures per month, unit, company, technology and market in one aggregation.

    ``euros`` sums the lines whose net money is non-zero and ``euro_lines`` counts them;
    ``mwh`` and ``mwh_lines`` do the same for energy. A group belongs to a measure's
    ledger when it has at least one such line, even if its sum is zero. Spark plans the
    aggregation as a map-side partial sum followed by a final sum, so a unit holding a
    large share of the lines is collapsed before the shuffle. ``by`` names further columns
    to keep apart.
    """
    euro_ok = _nonzero(F.col("net_cents"))
    mwh_ok = _nonzero(F.col("net_millis"))
    sums = (
        lines.where(euro_ok | mwh_ok)
        .groupBy(*LEDGER_KEYS, *by)
        .agg(
            F.sum(F.when(euro_ok, F.col("net_cents"))).alias("cents"),
            F.count_if(euro_ok).alias("euro_lines"),
            F.sum(F.when(mwh_ok, F.col("net_millis"))).alias("millis"),
            F.count_if(mwh_ok).alias("mwh_lines"),
        )
        .where(F.col("month").isNotNull())
    )
    return sums.select(
        *LEDGER_KEYS, *by,
        _from_units("cents", 2, "decimal(29,2)").alias("euros"), "euro_lines",
        _from_units("millis", 3, "decimal(29,3)").alias("mwh"), "mwh_lines",
    )


def _from_units(column: str, scale: int, decimal_type: str) -> Column:
    """Exact integer units (cents, thousandths) back to a decimal of the given scale."""
    return (F.col(column).cast("decimal(38,0)") / F.lit(10 ** scale)).cast(decimal_type)


def amounts_from_totals(totals: DataFrame) -> DataFrame:
    """The monthly euro ledger: groups with at least one line of non-zero money."""
    return totals.where(F.col("euro_lines") > 0).select(
        *LEDGER_KEYS, F.col("euros").alias("value"), F.lit(EUROS).alias("measure")
    )


def energy_from_totals(totals: DataFrame) -> DataFrame:
    """The monthly energy ledger, bounded to the markets that settle money.

    A market enters only when it has a row in the euro ledger; the market list is a
    small distinct set, so the semi-join is broadcast by adaptive execution.
    """
    markets = totals.where(F.col("euro_lines") > 0).select("market").distinct()
    return (
        totals.where(F.col("mwh_lines") > 0)
        .join(markets, "market", "left_semi")
        .select(*LEDGER_KEYS, F.col("mwh").alias("value"), F.lit(MWH).alias("measure"))
    )


def settlement_amounts(raw: DataFrame, **filters) -> DataFrame:
    """Monthly net euros settled per unit, company, technology and market."""
    return amounts_from_totals(monthly_totals(studied_lines(conform_lines(raw), **filters)))


def settlement_energy(raw: DataFrame, **filters) -> DataFrame:
    """Monthly net MWh per unit, company, technology and market of the settling markets."""
    return energy_from_totals(monthly_totals(studied_lines(conform_lines(raw), **filters)))


def settled_markets(amounts: DataFrame) -> DataFrame:
    """Each market of the euro ledger with its number of months and rows."""
    return amounts.groupBy("market").agg(
        F.countDistinct("month").alias("months"), F.count(F.lit(1)).alias("rows")
    )


def code_counts(raw: DataFrame, columns=("id_tecnologia", "id_grupo_empresarial",
                                         "id_mercado_electrico")) -> DataFrame:
    """Distinct values of the code columns with their line counts, nulls counted as a value.

    The columns are unpivoted into (field, code) pairs and counted in one aggregation,
    so the table is scanned once whatever the number of columns.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("code")) for c in columns
    ]))
    return (
        raw.select(pairs.alias("p"))
        .select("p.field", "p.code")
        .groupBy("field", "code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def bad_date_lines(raw: DataFrame) -> DataFrame:
    """Whole settlement lines whose settlement day cannot be read."""
    return raw.where(parse_dmy_date("fc_periodo").isNull())


def bad_date_summary(bad_lines: DataFrame) -> DataFrame:
    """One row per distinct unreadable day text: its lines and their net money."""
    net = F.col("i_v_tot") + F.col("i_c_tot")
    return bad_lines.groupBy("fc_periodo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(net), F.lit(0).cast("decimal(29,2)")).cast("decimal(29,2)").alias("money"),
    )


def technology_ranking(amounts: DataFrame, year: int = 2018) -> DataFrame:
    """Technologies ranked by the euros they settled in one year, largest first.

    The window ranks the per-technology totals, a handful of rows after the aggregate.
    """
    totals = (
        amounts.where(F.col("month").between(year * 100 + 1, year * 100 + 12))
        .groupBy("technology")
        .agg(F.sum("value").alias("total"))
    )
    order = Window.orderBy(F.col("total").desc(), F.col("technology").asc())
    return totals.select(
        "technology", "total", F.row_number().over(order).cast("int").alias("rank")
    )


def concept_trend(amounts: DataFrame, year: int = 2018, bound: float = 1e9) -> DataFrame:
    """Monthly euros per market for one year, keeping groups strictly within +-bound."""
    limit = F.lit(int(bound)).cast("decimal(38,2)")
    return (
        amounts.where(F.col("month").between(year * 100 + 1, year * 100 + 12))
        .groupBy("month", "market")
        .agg(F.sum("value").alias("total"))
        .where((F.col("total") > -limit) & (F.col("total") < limit))
        .select(month_start("month").alias("month_start"), "market", "total")
    )


def preview(raw: DataFrame, n: int = 1000) -> DataFrame:
    """A small slice of the settlement lines with the named columns."""
    return raw.select(*SETTLEMENT_COLUMNS).limit(n)


def late_lines(lines: DataFrame) -> DataFrame:
    """Studied lines per settlement month and number of months between that month and their load.

    ``lines`` are conformed lines (:func:`conform_lines` then :func:`studied_lines`);
    lines whose day or load stamp cannot be read are left out. A large count months
    after a month closed is what the merge-by-key ledger has to absorb.
    """
    loaded_month = (F.year("loaded_at") * 12 + F.month("loaded_at"))
    day_month = (F.year("day") * 12 + F.month("day"))
    return (
        lines.where(F.col("day").isNotNull() & F.col("loaded_at").isNotNull())
        .groupBy("month", (loaded_month - day_month).cast("int").alias("months_late"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(F.sum("net_cents"), F.lit(0)).alias("cents"))
        .select("month", "months_late", "lines",
                (F.col("cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(29,2)").alias("net_euros"))
    )


def daily_sums(lines: DataFrame) -> DataFrame:
    """Both measures per day, unit and market, with the lines of non-zero money and those of energy alone.

    ``lines`` are studied lines (:func:`studied_lines`); those without a readable day are
    left out.
    """
    euro_ok, mwh_ok = _nonzero(F.col("net_cents")), _nonzero(F.col("net_millis"))
    return lines.where((euro_ok | mwh_ok) & F.col("day").isNotNull()).groupBy("day", "unit", "market").agg(
        F.count_if(euro_ok).alias("euro_lines"), F.count_if(mwh_ok & ~F.coalesce(euro_ok, F.lit(False))).alias("energy_lines"),
        F.coalesce(F.sum(F.when(euro_ok, F.col("net_cents"))), F.lit(0)).alias("cents"),
        F.coalesce(F.sum(F.when(mwh_ok, F.col("net_millis"))), F.lit(0)).alias("millis"))


def daily_profile(sums: DataFrame) -> DataFrame:
    """Lines, euros and MWh settled per day, unit and market, and the share of the day's lines.

    ``sums`` is a stored table of :func:`daily_sums`. As in the monthly ledgers, energy
    counts only in markets that settle money. Each line counts once, copies included.
    """
    markets = sums.where("euro_lines > 0").select("market").distinct().withColumn("settled", F.lit(True))
    energy = F.coalesce("settled", F.lit(False))
    counted = sums.join(markets, "market", "left").select(
        "day", "unit", "market",
        (F.col("euro_lines") + F.when(energy, F.col("energy_lines")).otherwise(0)).alias("lines"),
        _from_units("cents", 2, "decimal(29,2)").alias("euros"),
        F.when(energy, _from_units("millis", 3, "decimal(29,3)")).otherwise(F.lit(0)).cast("decimal(29,3)").alias("mwh"),
    ).where("lines > 0")
    days = counted.groupBy("day").agg(F.sum("lines").alias("day_lines"))
    return counted.join(days, "day").withColumn("day_share", F.col("lines") / F.col("day_lines")).drop("day_lines")
