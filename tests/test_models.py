"""Model properties: trees predict training means, models follow planted signals."""

import random

import pytest
from pyspark.sql import functions as F

from plantledger.jobs.modeling import crowded_radius, neighbours_within_reach
from plantledger.modeling import trees
from plantledger.modeling.features import assemble
from plantledger.modeling.kernel import fit_kernel_model


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    # Made-up unit-months whose cost grows with production, plus noise.
    rows = [(f"U{i % 17}", 201801 + i % 12, 1 + i % 8, float(p), -3.0 * p - 500 * (i % 8) + rnd.gauss(0, 50))
            for i, p in enumerate(rnd.uniform(0, 1000) for _ in range(240))]
    return spark.createDataFrame(rows, "unit string, month int, num_tech int, power_mwh double, cost double")


FEATURES = ["month", "num_tech", "power_mwh"]


def test_tree_predictions_are_training_means(spark, planted):
    data = assemble(planted, FEATURES)
    model = trees.decision_tree(10).fit(data)
    pred = model.transform(data)
    lo, hi = planted.agg(F.min("cost"), F.max("cost")).first()
    stats = pred.agg(F.min("prediction"), F.max("prediction"), F.countDistinct("prediction")).first()
    slack = 1e-9 * max(abs(lo), abs(hi))
    assert lo - slack <= stats[0] and stats[1] <= hi + slack and stats[2] <= 1024
    tree_mae = pred.agg(F.avg(F.abs(F.col("cost") - F.col("prediction")))).first()[0]
    mean = planted.agg(F.avg("cost")).first()[0]
    mean_mae = planted.agg(F.avg(F.abs(F.col("cost") - F.lit(mean)))).first()[0]
    assert tree_mae <= mean_mae


def test_kernel_model_follows_a_planted_signal(spark, planted):
    scaled = planted.selectExpr("(power_mwh - 500) / 290 AS x", "cost / 1000 AS y")
    scored = fit_kernel_model(scaled, ["x"], "y", gamma=1.0).predict(scaled, "guess")
    error, spread = scored.agg(F.avg(F.abs(F.col("y") - F.col("guess"))),
                               F.avg(F.abs(F.col("y") - scaled.agg(F.avg("y")).first()[0]))).first()
    assert error < 0.9 * spread


def test_approximate_neighbours_are_found_for_every_row_of_a_large_set(spark):
    # Made-up rows: dense in the middle, sparse at the ends.
    rows = spark.range(6000).selectExpr(
        "CAST(201801 + id % 12 AS INT) AS month", "concat('U', id) AS unit", "'GN' AS technology",
        "CAST(1 + id % 8 AS INT) AS num_tech", "CAST(pow((id - 3000) / 100.0, 3) AS DOUBLE) AS power_mwh",
        "CAST(-id AS DOUBLE) AS cost")
    test, train = rows.where("pmod(hash(unit), 40) = 0"), rows.where("pmod(hash(unit), 40) != 0")
    found = neighbours_within_reach(test, train, 15, train.count(), [11.0, 7.0, 54000.0])
    assert found.count() == test.count() and found.agg(F.min("candidates")).first()[0] == 15


def test_first_radius_holds_few_rows_however_large_the_set(spark):
    # Made-up rows, most of them close to zero.
    for size in (6000, 48000):
        rows = spark.range(size).selectExpr("201801 AS month", "1 AS num_tech", f"1e6 * pow(id / {size}, 3) AS power_mwh")
        radius = crowded_radius(rows, [0.0, 0.0, 1e6], 15, size)
        assert 15 <= rows.where(F.col("power_mwh") <= radius).count() <= 1500
