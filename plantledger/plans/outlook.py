"""Forecasts of plant margins, with a range and a trial on months that are already known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PLANT = ["unit", "technology"]
TRIAL_MONTHS, AHEAD, LEAST_MONTHS, MISSED = 6, 12, 12, 0.2


def _period(month) -> Column:
    """Months counted without gaps between years."""
    return F.floor(F.col(month) / 100).cast("int") * 12 + F.col(month) % 100 - 1


def _month(period: Column) -> Column:
    return (F.floor(period / 12) * 100 + period % 12 + 1).cast("int")


def _at_rank(sorted_values: str, rank: Column) -> Column:
    """The value at a fractional rank (from 1) of a sorted array, between its neighbours."""
    rank = F.greatest(F.lit(1.0), F.least(rank, F.size(sorted_values).cast("double")))
    below, above = (F.element_at(sorted_values, f(rank).cast("int")) for f in (F.floor, F.ceil))
    return below + (above - below) * (rank - F.floor(rank))


def forecast_margins(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (plant and period) with ``year_ago``, ``forecast``, ``low`` and ``high``, learned from ``known``.

    A forecast is the plant's median margin, moved towards its margin of a year ago by as
    much as known margins followed theirs, over all plants. The range leaves out a tenth of the plant's
    past errors on each side, by ranks that allow for their small number. Plants with less
    than a year of known months get no forecast. A plant has one row a month, so its
    errors fit into one array.
    """
    levels = known.groupBy(*PLANT).agg(
        F.median("margin").alias("level"), F.stddev_pop("margin").alias("spread"), F.count("*").alias("months"),
    ).where(F.col("months") >= LEAST_MONTHS).drop("months")
    year_before = known.select(*PLANT, (F.col("period") + 12).alias("period"), F.col("margin").alias("year_ago"))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(levels, PLANT).join(year_before, [*PLANT, "period"], "left")

    now, before = ((F.col(c) - F.col("level")) / F.nullif("spread", F.lit(0.0)) for c in ("margin", "year_ago"))
    # Sums in another order differ in their last digits; rounded, equal margins give equal forecasts.
    followed = round(placed(known).agg(F.regr_slope(now, before)).first()[0] or 0.0, 9)
    moved = F.coalesce(F.col("year_ago") - F.col("level"), F.lit(0.0)) * min(max(followed, 0.0), 1.0)
    forecast = F.col("level") + moved
    errors = placed(known).groupBy(*PLANT).agg(F.array_sort(F.collect_list(F.col("margin") - forecast)).alias("errors"))
    ranks = (F.size("errors") + 1) * F.lit(MISSED / 2)
    return (placed(wanted).withColumn("forecast", forecast).join(errors, PLANT)
            .withColumn("low", F.col("forecast") + F.least(F.lit(0.0), _at_rank("errors", ranks)))
            .withColumn("high", F.col("forecast") + F.greatest(F.lit(0.0), _at_rank("errors", F.size("errors") + 1 - ranks)))
            .drop("level", "spread", "errors"))


def margin_outlook(margins: DataFrame) -> DataFrame:
    """Forecasts for the year after the last month ('outlook') and for the last six months ('trial').

    ``margins`` has one row for each month, unit and technology. Trial forecasts are
    learned from the months before the trial alone; their ``margin`` is the known one.
    """
    rows = margins.select(*PLANT, _period("month").alias("period"), F.col("integral_margin").alias("margin"))
    latest = rows.agg(F.max("period")).first()[0] or 0
    in_trial = F.col("period") > latest - TRIAL_MONTHS
    ahead = rows.select(*PLANT).distinct().select(
        *PLANT, F.explode(F.sequence(F.lit(latest + 1), F.lit(latest + AHEAD))).alias("period"),
        F.lit(None).cast("double").alias("margin"))
    kinds = {"trial": forecast_margins(rows.where(~in_trial), rows.where(in_trial)), "outlook": forecast_margins(rows, ahead)}
    trial, outlook = (found.withColumn("kind", F.lit(kind)) for kind, found in kinds.items())
    return trial.unionByName(outlook).select(
        "kind", _month(F.col("period")).alias("month"), *PLANT, "margin", "year_ago", "forecast", "low", "high")
