"""Forecasts of plant margins, and the ledger as of an earlier moment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantledger.jobs import ledger, settlement
from plantledger.jobs.chain import LedgerChain
from plantledger.plans import settlements as plan
from plantledger.plans.history import ledger_as_of
from plantledger.plans.outlook import margin_outlook
from plantledger.sources.tables import LedgerInputs


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_trial_shows_useful_forecasts(spark, data_root, name):
    folder = f"{data_root}/{name}"
    margins = {(r.month, r.unit, r.technology): r.integral_margin for r in LedgerChain(spark, folder).margins.collect()}
    found = ledger.margin_outlook(spark, folder).collect()
    trial = [r for r in found if r.kind == "trial"]
    months = sorted({m for m, _, _ in margins})
    first = months[-6]
    known = [v for (m, _, _), v in margins.items() if m < first]
    assert all(r.low <= r.forecast <= r.high for r in found)
    assert all(r.margin == margins[r.month, r.unit, r.technology] for r in trial)
    assert all(r.year_ago == margins.get((r.month - 100, r.unit, r.technology)) for r in found)
    assert 0.5 <= sum(r.low <= r.margin <= r.high for r in trial) / len(trial) <= 0.95
    plain = sum(abs(r.margin - sum(known) / len(known)) for r in trial)
    assert sum(abs(r.margin - r.forecast) for r in trial) < plain
    ahead = [r for r in found if r.kind == "outlook"]
    assert len(ahead) == 12 * len({(r.unit, r.technology) for r in ahead}) and min(r.month for r in ahead) > months[-1]


def test_trial_learns_nothing_from_its_own_months(spark):
    # Made-up margins of two plants over two years, and one plant that is too young.
    rows = [(201801 + i % 12 + 100 * (i // 12), u, "GN", float(i * i % 37 + 10 * len(u))) for u in ("A", "BB") for i in range(24)]
    rows += [(201907 + i, "young", "GN", 1.0) for i in range(6)]
    margins = spark.createDataFrame(rows, "month int, unit string, technology string, integral_margin double")
    changed = margins.withColumn("integral_margin", F.when(F.col("month") > 201906, -999.0).otherwise(F.col("integral_margin")))
    first, second = ({(r.month, r.unit): (r.forecast, r.low, r.high) for r in margin_outlook(m).where("kind = 'trial'").collect()}
                     for m in (margins, changed))
    assert first == second and len(first) == 12
    assert margin_outlook(margins.limit(0)).count() == 0


def test_history_gives_the_ledger_of_any_moment(spark, data_root):
    folder = f"{data_root}/odd"
    history = settlement.settlement_ledger_history(spark, folder)
    lines = plan.studied_lines(plan.conform_lines(LedgerInputs(spark, folder).settlements()))
    keys = [*plan.LEDGER_KEYS, "value"]
    for moment in (dt.datetime(2018, 9, 30), dt.datetime(2019, 6, 15, 12), dt.datetime(2030, 1, 1)):
        loaded = lines.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(moment)))
        want = plan.amounts_from_totals(plan.monthly_totals(loaded)).select(keys).collect()
        got = ledger_as_of(history, moment).select(keys).collect()
        assert sorted(map(str, got)) == sorted(map(str, want))
