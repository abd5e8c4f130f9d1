"""Small hand-built cases with known answers, one per ledger rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantledger.functions.dates import month_key, parse_dmy_date, previous_month_key
from plantledger.functions.names import concept_column
from plantledger.functions.numbers import format_decimal, parse_decimal, truncate_to_integer
from plantledger.modeling.evaluation import absolute_error, squared_error, trimmed_error
from plantledger.modeling.features import standard_scale
from plantledger.modeling.linear import fit_least_squares
from plantledger.modeling.neighbors import first_of_each_point, knn_predict, knn_predict_all_k, nearest_neighbours
from plantledger.modeling.split import assign_split
from plantledger.operators.relational import recode_area, sample_rows, without_denied
from plantledger.operators.stats import describe_numeric, histogram, zscore_filter
from plantledger.operators.timeseries import deaccumulate, lag_exact_month
from plantledger.plans import costs, ledger, settlements


def line(day="07/03/2018 00:00:00", unit="U1", company="EMPRESA1", tech="GN", market="M. Diario",
         qv="0", qc="0", iv="0", ic="0", loaded="10/03/2018 00:00:00"):
    def dec(v):
        return None if v is None else Decimal(v)

    return (day, unit, "A1", company, tech, "R1", market, "G1", None, dec(qv), dec(qc), dec(iv), dec(ic),
            "10/03/2018 00:00:00", loaded)


def test_day_first_dates(spark):
    df = spark.createDataFrame([("1/3/2018 0:00:00",), ("31/02/2018 00:00:00",), ("29/02/2020",)], "s string")
    got = [r.m for r in df.select(month_key(parse_dmy_date("s")).alias("m")).collect()]
    assert got == [201803, None, 202002]


def test_previous_month_crosses_the_year(spark):
    df = spark.createDataFrame([(201801,), (201912,)], "m int")
    assert [r.p for r in df.select(previous_month_key("m").alias("p")).collect()] == [201712, 201911]


def test_decimal_text_and_truncation(spark):
    df = spark.createDataFrame([("  -1234,56",), ("1,5e+07",), ("NA",), ("",), (None,)], "v string")
    out = df.select(parse_decimal("v").alias("d")).select("d", truncate_to_integer("d").alias("t")).collect()
    assert [r.d for r in out] == [Decimal("-1234.560000"), Decimal("15000000.000000"), None, None, None]
    assert [r.t for r in out] == [-1234, 15000000, 0, 0, 0]


def test_format_then_parse_is_identity(spark):
    df = spark.createDataFrame([(Decimal("-1234.50"),), (Decimal("0.01"),)], "v decimal(29,2)")
    back = df.select(parse_decimal(format_decimal("v", ",")).alias("b"), "v").collect()
    assert all(r.b == r.v for r in back)
    assert df.select(format_decimal("v", ",").alias("t")).first().t == "-1234,50"


def test_waste_rows(spark):
    entries = spark.createDataFrame(
        [("W.xlsx", "31/12/2017", "U9", "SERV_GEST_RES", "EUROS", 250.0),
         ("W.xlsx", "31/12/2017", "U9", "SERV_GEST_RES", "EUROS", 0.0),
         ("W.xlsx", "31/12/2017", "U9", "SERV_GEST_RES", "KG", 9.0),
         ("W.xlsx", "31/02/2017", "U9", "SERV_GEST_RES", "EUROS", 5.0)],
        "workbook string, fc_periodo string, id_nodo string, id_cuenta string, id_unidad string, valor double")
    out = costs.waste_costs(entries).collect()
    assert [(r.month, r.value, r.technology, r.area) for r in out] == [(201712, -250.0, "NC", "ESPAÑA")]


BALANCES = ("version int, id_grupo_empresarial string, id_upr string, id_e4e_nodo string, "
            "id_concepto_ctrl string, id_tecnologia string, id_area_sistema string, id_unidad string, "
            "valor string")


def test_deaccumulation_per_year(spark):
    rows = [(201711, "E1", "U1", "N1", "ATR", "GN", "ESPAÑA", "EUROS", "-100"),
            (201712, "E1", "U1", "N1", "ATR", "GN", "ESPAÑA", "EUROS", "-130"),
            (201801, "E1", "U1", "N1", "ATR", "GN", "ESPAÑA", "EUROS", "-20"),
            (201803, "E1", "U1", "N1", "ATR", "GN", "ESPAÑA", "EUROS", "-70")]
    out = costs.accounting_costs(spark.createDataFrame(rows, BALANCES), denied=None).orderBy("month").collect()
    assert [float(r.value) for r in out] == [-100, -30, -20, -50]


def test_two_nodes_do_not_subtract_from_each_other(spark):
    rows = [(201801, "E1", "U1", "A", "ATR", "GN", None, "EUROS", "-10"),
            (201802, "E1", "U1", "A", "ATR", "GN", None, "EUROS", "-30"),
            (201801, "E1", "U1", "B", "ATR", "GN", None, "EUROS", "-100"),
            (201802, "E1", "U1", "B", "ATR", "GN", None, "EUROS", "-150")]
    out = (costs.accounting_costs(spark.createDataFrame(rows, BALANCES), denied=None)
           .groupBy("month").agg(F.sum("value").alias("v")).orderBy("month").collect())
    assert [float(r.v) for r in out] == [-110, -70]


def test_deny_list_keeps_missing_concepts(spark):
    df = spark.createDataFrame([("ATR",), ("INGR_MERCADO",), (None,)], "c string")
    denied = spark.createDataFrame([("INGR_MERCADO",)], "concept string")
    kept = [r.c for r in without_denied(df, "c", denied).collect()]
    assert sorted(kept, key=str) == ["ATR", None]


def test_area_recoding(spark):
    df = spark.createDataFrame([("PORTUGAL",), ("SIN ASIGNAR",), (None,)], "a string")
    assert [r.x for r in df.select(recode_area("a").alias("x")).collect()] == ["PORTUGAL", "ESPAÑA", None]


def test_unit_area_backfill(spark):
    acc = spark.createDataFrame([("U1", "PORTUGAL"), ("U1", None), ("U2", None), ("U3", "ESPAÑA"),
                                 ("U3", "PORTUGAL")], "unit string, area string")
    empty = spark.createDataFrame([], "unit string, area string")
    got = {r.unit: r.area for r in ledger.unit_area_lookup(acc, empty.select("unit"), empty).collect()}
    assert got == {"U1": "PORTUGAL", "U2": "ESPAÑA", "U3": "PORTUGAL"}


def test_zscore_filter_rounds_and_ignores_constant_columns(spark):
    nine = spark.createDataFrame([(0.0, 1.0)] * 9 + [(10.0, 1.0)], "x double, c double")
    assert nine.transform(lambda d: zscore_filter(d, ["x", "c"])).count() == 9
    four = spark.createDataFrame([(0.0,)] * 4 + [(5.0,)], "x double")
    assert zscore_filter(four, ["x"]).count() == 4


def test_lag_needs_exactly_the_previous_month(spark):
    df = spark.createDataFrame([("U1", "GN", 201801, -1.0), ("U1", "GN", 201802, -2.0), ("U1", "GN", 201804, -4.0),
                                ("U2", "GN", 201802, -9.0)], "unit string, technology string, month int, cost double")
    out = lag_exact_month(df, ["unit", "technology"], "cost").where(F.col("cost_lag_1").isNotNull()).collect()
    assert [(r.unit, r.month, r.cost_lag_1) for r in out] == [("U1", 201802, -1.0)]


def test_scaling_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1.0, False), (3.0, False), (5.0, True)], "x double, is_test boolean")
    out = standard_scale(df, ["x"], ~F.col("is_test")).collect()
    assert [r.x for r in out] == [-1.0, 1.0, 3.0]


def test_nearest_neighbours_break_ties_and_use_all_when_few(spark):
    refs = spark.createDataFrame([("a", 1, 0.0, 0.0), ("b", 1, 1.0, 10.0), ("c", 1, 5.0, 50.0)],
                                 "unit string, month int, x double, cost double")
    q = spark.createDataFrame([("q", 1, 0.4)], "unit string, month int, x double")
    nn = nearest_neighbours(q, refs, ["x"], "cost", 2, ["unit", "month"], ["unit", "month"])
    assert knn_predict(nn, ["unit", "month"], "cost", 2).first().prediction == 5.0
    all_k = {r.k: r.prediction for r in knn_predict_all_k(
        nearest_neighbours(q, refs, ["x"], "cost", 5, ["unit", "month"], ["unit", "month"]),
        ["unit", "month"], "cost", [1, 2, 5]).collect()}
    assert all_k == {1: 0.0, 2: 5.0, 5: 20.0}


def test_nearest_neighbours_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    # Made-up points on a skewed band feature, with repeated values to force ties.
    refs = [(f"r{i}", 201801 + i % 12, rnd.choice([1, 2, 3]), rnd.choice([0.0, 5.0, rnd.expovariate(0.01)]),
             float(i)) for i in range(400)]
    queries = [(f"q{i}", 201801 + i % 12, rnd.choice([1, 2]), rnd.expovariate(0.01)) for i in range(60)]
    rdf = spark.createDataFrame(refs, "unit string, month int, num_tech int, power_mwh double, cost double")
    qdf = spark.createDataFrame(queries, "unit string, month int, num_tech int, power_mwh double")
    feats = ["month", "num_tech", "power_mwh"]
    nn = nearest_neighbours(qdf, rdf, feats, "cost", 7, ["unit"], ["unit", "month"], rows_per_bucket=16)
    got = {}
    for r in nn.collect():
        got.setdefault(r.unit, []).append((r.rank, r.cost))
    for unit, month, tech, power in queries:
        ranked = sorted(refs, key=lambda r: ((month - r[1]) ** 2 + (tech - r[2]) ** 2 + (power - r[3]) ** 2,
                                             r[0], r[1]))[:7]
        assert [c for _, c in sorted(got[unit])] == [r[4] for r in ranked]


def test_equal_references_beyond_the_kth_are_left_out_of_the_search(spark):
    # Made-up rows: 40 units share one point in each of two groups, and one unit stands apart.
    refs = spark.createDataFrame([(g, f"u{i:02d}", 1, 5.0, float(i)) for g in (0, 1) for i in range(40)]
                                 + [(0, "apart", 1, 5.5, 99.0)], "g int, unit string, month int, x double, cost double")
    kept = first_of_each_point(refs, ["x"], ["unit", "month"], 3, "g")
    assert sorted((r.g, r.unit) for r in kept.collect()) == [
        (0, "apart"), (0, "u00"), (0, "u01"), (0, "u02"), (1, "u00"), (1, "u01"), (1, "u02")]
    queries = spark.createDataFrame([(0, "q", 5.4), (1, "p", 5.4)], "g int, unit string, x double")
    found = nearest_neighbours(queries, refs, ["x"], "cost", 3, ["unit"], ["unit", "month"], group="g")
    assert sorted((r.unit, r["rank"], r.cost) for r in found.collect()) == [
        ("p", 1, 0.0), ("p", 2, 1.0), ("p", 3, 2.0), ("q", 1, 99.0), ("q", 2, 0.0), ("q", 3, 1.0)]


def test_least_squares_recovers_coefficients_and_minimum_norm(spark):
    rows = [(float(a), float(b), float(a + b), 3.0 + 2.0 * a - 1.0 * b) for a in range(5) for b in range(4)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = fit_least_squares(df, ["a", "b"], "y")
    assert fit.intercept == pytest.approx(3.0) and fit.coefficients == pytest.approx((2.0, -1.0))
    collinear = fit_least_squares(df, ["a", "b", "c"], "y")
    pred = df.select((collinear.predict() - F.col("y")).alias("e")).agg(F.max(F.abs("e"))).first()[0]
    assert pred < 1e-8


def test_error_scores(spark):
    df = spark.createDataFrame([(-10.0, -12.0), (-30.0, -26.0)], "cost double, prediction double")
    a = absolute_error(df).first()
    s = squared_error(df).first()
    assert (a.mae, a.mae_pct) == (3.0, 15)
    assert (s.mse, s.mse_pct) == (10.0, 2)


def test_trimmed_error_drops_the_most_negative_residual(spark):
    df = spark.createDataFrame([("U1", 201801, -10.0, -5.0), ("U2", 201801, -10.0, -9.0), ("U3", 201801, -10.0, -12.0)],
                               "unit string, month int, cost double, prediction double")
    r = trimmed_error(df, factor=1.0).first()
    assert (r.dropped_unit, r.rows) == ("U1", 2)
    assert r.trimmed_rmse == pytest.approx((2.5) ** 0.5)


def test_histogram_bins_close_the_last(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "r double")
    assert [r.rows for r in histogram(df, "r", 2).orderBy("bin").collect()] == [2, 3]
    same = spark.createDataFrame([(1.0,), (1.0,)], "r double")
    assert [r.rows for r in histogram(same, "r", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_split_depends_only_on_key(spark):
    df = spark.createDataFrame([("UPR1", 201801), ("UPR1", 201802)], "unit string, month int")
    a = assign_split(df).collect()
    b = assign_split(df.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all((r.fold is None) == r.is_test for r in a)


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double").repartition(3)
    got = {r.statistic: r.value for r in describe_numeric(df, "x").collect()}
    assert got["25%"] == 1.75 and got["50%"] == 2.5 and got["75%"] == 3.25 and got["count"] == 4


def test_sample_is_seeded_and_exact(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    a = [r.k for r in sample_rows(df, 20, 7, ["k"]).collect()]
    b = [r.k for r in sample_rows(df.repartition(5), 20, 7, ["k"]).collect()]
    assert len(set(a)) == 20 and sorted(a) == sorted(b)
    assert sample_rows(df.limit(5), 20, 7, ["k"]).count() == 5


def test_concept_column_names():
    assert concept_column("M. Diario") == "m_diario"
    assert concept_column("CANON_HID_CATALUÑA") == "canon_hid_cataluna"
    assert concept_column("I. G. Desvíos y Terciaria") == "i_g_desvios_y_terciaria"


def test_deaccumulate_inverts_a_running_sum(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=14))
    def check(values):
        months = [201801 + i if i < 12 else 201901 + i - 12 for i in range(len(values))]
        running, total, year = [], 0, None
        for m, v in zip(months, values):
            total = v if m // 100 != year else total + v
            year = m // 100
            running.append((m, "S", float(total)))
        df = spark.createDataFrame(running, "month int, s string, balance double")
        out = deaccumulate(df, ["s"]).orderBy("month").collect()
        assert [r.value for r in out] == [float(v) for v in values]

    check()


def test_dates_as_timestamps_parse(spark):
    df = spark.createDataFrame([("10/03/2018 00:00:00",)], "s string")
    from plantledger.functions.dates import parse_dmy_timestamp

    assert df.select(parse_dmy_timestamp("s").alias("t")).first().t == dt.datetime(2018, 3, 10)


def test_ordinal_encode_follows_first_appearance(spark):
    from plantledger.operators.relational import ordinal_encode

    df = spark.createDataFrame([("GN", 3), ("NC", 1), ("GN", 2), ("EB", 5)], "t string, pos int")
    got = {r.t: r.t_code for r in ordinal_encode(df, "t", ["pos"]).collect()}
    assert got == {"NC": 1, "GN": 2, "EB": 3}


def test_one_hot_levels_are_alphabetical(spark):
    from plantledger.operators.relational import one_hot

    df = spark.createDataFrame([("GN",), ("NC",)], "t string")
    out = one_hot(df, "t")
    assert out.columns == ["t", "GN", "NC"]
    assert [tuple(r) for r in out.orderBy("t").collect()] == [("GN", 1, 0), ("NC", 0, 1)]


def test_control_total_truncates_each_row_and_compares_with_a_figure(spark):
    df = spark.createDataFrame([(Decimal("-1234.560000"),), (Decimal("10.900000"),), (None,)],
                               "value decimal(38,6)")
    t = ledger.control_total(df).first()
    assert (t.rows, t.total, t.whole_euros, t.negative_rows) == (3, Decimal("-1223.660000"), -1224, 1)
    c = ledger.compare_control_total(ledger.control_total(df), "-1200").first()
    assert c.difference == Decimal("-23.660000")
