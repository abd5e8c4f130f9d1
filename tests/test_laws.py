"""Jobs whose exact output is open, checked against the laws they promise."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from plantledger.jobs import ledger, modeling, settlement
from plantledger.modeling import trees
from plantledger.modeling.features import assemble
from plantledger.plans import equivalent_sql as sql


def duck(folder):
    con = duckdb.connect()
    for t in ["settlements", "waste_entries", "cost_balances", "concepts"]:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def test_approximate_quartiles_are_column_values_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    for r in settlement.describe_settlements_approx(spark, folder).collect():
        c = r.column_name
        n, lo, hi = con.execute(f"select count({c}), min({c}), max({c}) from settlements").fetchall()[0]
        assert (r["count"], r["min"], r["max"]) == (n, float(lo), float(hi))
        values = sorted(float(v[0]) for v in con.execute(f"select {c} from settlements where {c} is not null").fetchall())
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert got in set(values)
            first = values.index(got)
            last = len(values) - 1 - values[::-1].index(got)
            target = p * n
            assert max(0.0, first - target, target - last) <= 0.01 * n


def test_preview_rows_are_settlement_lines(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = Counter(tuple(r) for r in settlement.settlement_preview(spark, folder).collect())
    table = Counter(tuple(r) for r in spark.read.parquet(f"{folder}/settlements.parquet").collect())
    assert sum(got.values()) == 1000
    assert all(table[row] >= k for row, k in got.items())


def test_sample_is_exact_seeded_and_from_the_wide_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = [tuple(r) for r in ledger.sample_model_rows(spark, folder).collect()]
    b = [tuple(r) for r in ledger.sample_model_rows(spark, folder).collect()]
    table = {tuple(r) for r in ledger.model_table(spark, folder).collect()}
    assert len(a) == 20 and len(set(a)) == 20 and sorted(a) == sorted(b)
    assert set(a) <= table


def test_competitor_estimates_keep_the_margin_identity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = modeling.competitor_margin_estimate(spark, folder)
    rows = out.collect()
    assert rows and {r.company for r in rows} <= {"EMPRESA2", "EMPRESA3"}
    assert all(abs(r.estimated_margin - (r.revenue + r.estimated_cost)) < 1e-6 * max(1, abs(r.revenue)) for r in rows)
    assert not {r.technology for r in rows} & {"BX", "BP"}
    con = duck(folder)
    want = dict(((m, u, c, t), float(v)) for m, u, c, t, v in con.execute(
        "select month, unit, company, technology, sum(value) from (" + sql.SETTLEMENT_ENERGY +
        ") where company in ('EMPRESA2', 'EMPRESA3') and technology not in ('BX', 'BP') group by all "
        "having sum(value) > 0").fetchall())
    assert {(r.month, r.unit, r.company, r.technology): r.power_mwh for r in rows} == pytest.approx(want)
    split = modeling.base_model_rows(spark, folder)
    model = trees.boosted_trees(100, 0.1, 6, 0.7, 1.0).fit(assemble(split.where(~F.col("is_test")), modeling.BASE_FEATURES))
    test = model.transform(assemble(split.where(F.col("is_test")), modeling.BASE_FEATURES))
    mean = split.where(~F.col("is_test")).agg(F.avg("cost")).first()[0]
    mae = test.agg(F.avg(F.abs(F.col("cost") - F.col("prediction")))).first()[0]
    mean_mae = test.agg(F.avg(F.abs(F.col("cost") - F.lit(mean)))).first()[0]
    assert mae < mean_mae


def test_fold_scores_cover_the_training_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    folds = modeling.boosted_cross_validation(spark, folder).collect()
    rows = modeling.scaled_features(spark, folder)
    train = rows.where(~F.col("is_test")).groupBy("fold").count().collect()
    assert {r.fold: r.rows for r in folds} == {r.fold: r["count"] for r in train}
    assert all(r.mse >= 0 for r in folds)


def test_trim_and_refit_removes_five_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    r = modeling.trim_and_refit(spark, folder).first()
    tests = modeling.scaled_features(spark, folder).where("is_test").count()
    assert r.rows_after == r.rows_before - min(5, tests)
    assert r.mse_before >= 0 and r.mse_after >= 0


def test_margin_report_levels_and_periods_add_up(spark, data_root):
    rows = ledger.margin_report(spark, f"{data_root}/odd").collect()
    measures = ("revenue", "costs", "margin", "power_mwh")
    levels, months = {}, {}
    for r in rows:
        period, group = (r.year, r.month), (r.level, r.area, r.technology, r.unit, r.year)
        for m in measures:
            levels.setdefault(period, {}).setdefault(m, Counter())[r.level] += r[m]
            months.setdefault(group, {}).setdefault(m, [0, 0])[r.month is None] += r[m]
    assert {p[1] is None for p in levels} == {True, False}
    assert all(len(totals) == 4 and len(set(totals.values())) == 1 for of in levels.values() for totals in of.values())
    assert all(by_month == year for of in months.values() for by_month, year in of.values())


def test_daily_profile_adds_up_to_the_monthly_ledgers(spark, data_root):
    folder = f"{data_root}/odd"
    daily = settlement.settlement_daily_profile(spark, folder).collect()
    shares, sums = Counter(), {"euros": Counter(), "mwh": Counter()}
    for r in daily:
        shares[r.day] += r.day_share
        for measure, held in sums.items():
            held[(r.day.year * 100 + r.day.month, r.unit, r.market)] += r[measure]
    assert all(s == pytest.approx(1) for s in shares.values())
    for measure, job in (("euros", settlement.settlement_amounts), ("mwh", settlement.settlement_energy)):
        monthly = Counter()
        for r in job(spark, folder).collect():
            monthly[(r.month, r.unit, r.market)] += r.value
        assert {k: v for k, v in monthly.items() if v} == {k: v for k, v in sums[measure].items() if v}
