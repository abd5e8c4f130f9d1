"""Forests grown from binned sums equal trees grown row by row, and never learn from the rows they predict."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantledger.jobs import modeling
from plantledger.modeling.forest import _times_drawn, unseen_forest_predictions

FEATURES = ["month", "num_tech", "power_mwh"]


def planted_rows(spark, change=0.0):
    """Made-up unit-months; ``change`` is added to the costs of fold 2 and of the rows without a fold."""
    rnd, rows = random.Random(5), []
    for i in range(90):
        fold, power = None if i % 9 == 0 else i % 3, float(rnd.randrange(40))
        cost = -3.0 * power - 50 * (i % 4) + rnd.randrange(30)
        rows.append((f"U{i}", 201801 + i % 6, 1 + i % 4, power, cost + (change if fold in (2, None) else 0), fold))
    return spark.createDataFrame(rows, "unit string, month int, num_tech int, power_mwh double, cost double, fold int")


def plain_tree(rows, least, depth):
    """A function that predicts one point, from (features, label) rows, by trying every cut."""
    mean = sum(y for _, y in rows) / len(rows)
    best, rule = -sum((y - mean) ** 2 for _, y in rows) + 1e-6, None
    for f in range(3) if depth else ():
        for cut in sorted({x[f] for x, _ in rows}):
            sides = [[r for r in rows if r[0][f] <= cut], [r for r in rows if r[0][f] > cut]]
            if min(map(len, sides)) < least:
                continue
            score = -sum((y - np.mean([v for _, v in side])) ** 2 for side in sides for _, y in side)
            if score > best + 1e-6:
                best, rule = score, (f, cut, sides)
    if rule is None:
        return lambda x: mean
    f, cut, sides = rule
    low, high = (plain_tree(side, least, depth - 1) for side in sides)
    return lambda x: low(x) if x[f] <= cut else high(x)


def test_forests_equal_trees_grown_row_by_row(spark):
    rows = planted_rows(spark)
    found = unseen_forest_predictions(rows, FEATURES, "cost", "fold", [1, 4], [2, 6], [1, 3]).collect()
    assert len(found) == 90 * 8
    drawn = (rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(5))))
             .withColumn("times", _times_drawn(rows.columns, F.col("tree"))).collect())
    trees = {}
    off = 0
    for r in found:
        x = tuple(r[f] for f in FEATURES)
        guesses = []
        for tree in range(r.trees):
            key = (tree, r.fold, r.min_leaf, r.max_depth)
            if key not in trees:
                taught = [(tuple(d[f] for f in FEATURES), d.cost) for d in drawn if d.tree == tree
                          and d.fold is not None and d.fold != r.fold for _ in range(d.times)]
                trees[key] = plain_tree(taught, r.min_leaf, r.max_depth)
            guesses.append(trees[key](x))
        off += abs(np.mean(guesses) - r.prediction) > 1e-6
    assert off == 0


def test_no_row_is_predicted_from_its_own_fold(spark):
    both = [{(r.unit, r.max_depth): r for r in unseen_forest_predictions(
        planted_rows(spark, change), ["month", "num_tech", "power_mwh"], "cost", "fold", [1], [5], [2, 6]).collect()}
        for change in (0.0, 1000.0)]
    moved = [abs(both[1][k].prediction - r.prediction) for k, r in both[0].items() if r.fold in (0, 1)]
    assert np.mean(moved) > 100


def test_tables_without_rows_give_no_predictions(spark):
    empty = planted_rows(spark).limit(0)
    assert unseen_forest_predictions(empty, FEATURES, "cost", "fold", [1], [2], [3]).count() == 0


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_forest_grid_scores_every_setting(spark, folder):
    found = modeling.forest_grid_search(spark, folder).collect()
    assert {(r.min_leaf, r.max_depth) for r in found} == {(a, b) for a in (1, 2, 3) for b in range(3, 20)}
    best = [r for r in found if r.best]
    assert len(found) == 51 and len(best) == 1 and best[0].test_mae >= 0
    assert best[0].cv_mae == min(r.cv_mae for r in found) and all(r.test_mae is None for r in found if not r.best)


def test_coarse_models_share_their_test_rows(spark, folder):
    found = {r.model: r for r in modeling.coarse_grain_models(spark, folder).collect()}
    assert found.keys() == {"linear", "forest"} and found["linear"].test_rows == found["forest"].test_rows > 0
    assert found["linear"].trees is None and found["forest"].trees in (100, 150, 200)
    assert found["forest"].min_leaf in range(1, 10) and found["forest"].max_depth in (2, 3, 4)
