"""Rolling forecasts learn from earlier months only and beat the mean of what they learned from."""

import random

from plantledger.jobs import ledger
from plantledger.modeling import trees
from plantledger.modeling.rolling import forecast_months, rolling_predictions
from plantledger.plans.margins import FORECAST_FEATURES
from plantledger.session import materialize

KEYS = ["month", "unit", "technology"]


def test_forecast_months_need_enough_distinct_earlier_ones():
    assert forecast_months([201803, 201801, 201801, 201805], 2) == [201805]
    assert forecast_months([201801, 201802], 2) == []


def test_later_months_move_no_earlier_prediction(spark, scratch):
    rnd = random.Random(8)
    # Made-up unit-months whose cost grows with production.
    months = [201801, 201802, 201803, 201804, 201805]
    rows = [(m, f"U{u}", "GN", mwh := rnd.uniform(0, 900), -3 * mwh + rnd.gauss(0, 40)) for m in months for u in range(30)]
    changed = [(m, u, t, p * 7, c * 9 - 1e6) if m > 201804 else (m, u, t, p, c) for m, u, t, p, c in rows]
    changed += [(201805, f"V{i}", "NC", 5.0, -1.0) for i in range(500)]
    booster = trees.boosted_trees(4, 0.3, 3, 0.7, 1.0)

    def predict(table, name):
        stored = spark.createDataFrame(table, "month int, unit string, technology string, power_mwh double, cost double")
        stored = materialize(stored.repartition(1 + len(table) % 4), spark, name, f"{scratch}/{name}")
        found = rolling_predictions(stored, booster, ["month", "power_mwh"], KEYS, least_history=3).collect()
        return {(r.month, r.unit): (r.training_rows, r.prediction) for r in found}

    before, after = predict(rows, "before"), predict(changed, "after")
    assert {m for m, _ in before} == {201804, 201805}
    early = {k: v for k, v in before.items() if k[0] == 201804}
    assert len(early) == 30 and {n for n, _ in early.values()} == {90}
    assert early == {k: v for k, v in after.items() if k[0] == 201804}


def test_forecasts_beat_the_mean_of_the_training_rows(spark, data_root):
    rows = materialize(ledger.forecast_features(spark, f"{data_root}/sf0.01"), spark, "features")
    found = rolling_predictions(rows, trees.boosted_trees(15, 0.3, 4, 0.7, 1.0), FORECAST_FEATURES, KEYS).collect()
    known = rows.select("month", "cost").collect()
    months = {r.month for r in known}
    expected = {m for m in months if sum(e < m for e in months) >= 12}
    assert {r.month for r in found} == expected and len(found) == sum(r.month in expected for r in known)
    means = {m: [r.cost for r in known if r.month < m] for m in expected}
    assert all(r.training_rows == len(means[r.month]) for r in found)

    def median(values):
        return sorted(values)[len(values) // 2]

    naive = median([abs(r.cost - sum(means[r.month]) / len(means[r.month])) for r in found])
    assert median([abs(r.cost - r.prediction) for r in found]) < naive
