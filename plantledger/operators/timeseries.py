"""Monthly series operators: de-accumulation, lags and period numbering.

Windows are always partitioned by a series key, so the shuffle spreads series across
tasks; a series holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from plantledger.functions.dates import previous_month_key


def deaccumulate(df: DataFrame, series_keys, value: str = "balance", month: str = "month",
                 out: str = "value") -> DataFrame:
    """Year-to-date balances to monthly movements.

    Each balance minus the balance of the same series in the latest earlier month of the
    same calendar year; the first balance of a year is kept as it is, and a skipped
    month falls into the next month present.
    """
    year = F.floor(F.col(month) / 100)
    w = Window.partitionBy(*series_keys, year).orderBy(month)
    previous = F.lag(F.col(value)).over(w)
    return df.withColumn(out, F.col(value) - F.coalesce(previous, F.lit(0)))


def lag_exact_month(df: DataFrame, series_keys, value: str, month: str = "month",
                    lags: int = 1) -> DataFrame:
    """Add ``{value}_lag_i`` for i = 1..lags: the value of the same series exactly i months earlier.

    Rows without such a row get null; the caller decides whether to drop them.
    """
    w = Window.partitionBy(*series_keys).orderBy(month)
    out = df
    for i in range(1, lags + 1):
        target = F.col(month)
        for _ in range(i):
            target = previous_month_key(target)
        # The row i months back is at most i rows back in the ordered series.
        candidate = None
        for back in range(i, 0, -1):
            hit = F.when(F.lag(F.col(month), back).over(w) == target, F.lag(F.col(value), back).over(w))
            candidate = hit if candidate is None else F.coalesce(candidate, hit)
        out = out.withColumn(f"{value}_lag_{i}", candidate)
    return out


def period_index(df: DataFrame, month: str = "month", out: str = "month_index") -> DataFrame:
    """Number the distinct months present 1..n, earliest first, without gaps.

    Only the distinct months (a calendar-bounded handful of rows) are ranked; the
    numbering is then joined back.
    """
    months = df.select(month).distinct()
    numbered = months.select(month, F.dense_rank().over(Window.orderBy(month)).cast("int").alias(out))
    return df.join(F.broadcast(numbered), month)
