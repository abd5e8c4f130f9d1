"""Settlement lines paid at a price far from that of their market."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.functions.dates import month_key, parse_dmy_date


def unusual_prices(raw: DataFrame, bound: float = 2.0) -> DataFrame:
    """Lines whose euros per MWh lie ``bound`` or more standard deviations from their market's mean that month.

    A line has a price if its euros and MWh are neither null nor 0 and its day can be
    read. Means and deviations are aggregated first and joined to the lines, so the lines
    of a large market aren't brought together. Copies of a line count each.
    """
    priced = raw.select(
        parse_dmy_date("fc_periodo").alias("day"), F.col("id_upr").alias("unit"),
        F.col("id_grupo_empresarial").alias("company"), F.col("id_tecnologia").alias("technology"),
        F.col("id_mercado_electrico").alias("market"), (F.col("i_v_tot") + F.col("i_c_tot")).alias("euros"),
        (F.col("q_v_tot") + F.col("q_c_tot")).alias("mwh"),
    ).where("euros != 0 AND mwh != 0 AND day IS NOT NULL").withColumns({
        "month": month_key("day"), "price": F.col("euros").cast("double") / F.col("mwh").cast("double")})
    markets = priced.groupBy("month", "market").agg(
        F.avg("price").alias("market_price"), F.stddev_pop("price").alias("deviation")).where("deviation > 0")
    return (priced.join(markets, ["month", "market"])
            .withColumn("z", F.round((F.col("price") - F.col("market_price")) / F.col("deviation"), 9))
            .where(F.abs("z") >= bound)
            .select("day", "unit", "company", "technology", "market", "euros", "mwh", "price", "market_price", "z",
                    (F.col("euros").cast("double") - F.col("market_price") * F.col("mwh").cast("double")).alias("difference")))
