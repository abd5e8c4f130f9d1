"""Random forests for a whole grid of settings, each row predicted by forests that never saw it.

The features are cut into bins, so the rows of a tree come down to one count and one
label sum for each combination of bins that occurs. Spark draws the rows of all trees
and forms these sums in one aggregation. From them a task grows its trees level by
level, for every leaf size and fold at once. A tree of some depth is the upper part of a
deeper one, so a single growth gives the predictions of every depth.
"""

from __future__ import annotations

from itertools import pairwise
from math import exp, factorial, gcd

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, functions as F

#: Stands for the fold of rows that no tree learns from.
NO_FOLD = -1
MOST_TREES_A_TASK = 25
_POISSON = [exp(-1) * sum(1 / factorial(i) for i in range(k + 1)) for k in range(10)]


def _times_drawn(identity: list[str], tree: Column) -> Column:
    """How often a tree draws a row: Poisson distributed with mean 1, from a hash of the row and the tree."""
    chance = F.shiftrightunsigned(F.xxhash64(*identity, tree), 11) / F.lit(float(1 << 53))
    return sum(((chance >= bound).cast("int") for bound in _POISSON), F.lit(0))


def _best_cuts(place: np.ndarray, node: np.ndarray, bins: int, drawn: np.ndarray, total: np.ndarray,
               size: np.ndarray, whole: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the best cut of one feature: its score and the last bin that goes left."""
    order = np.argsort(node * bins + place, kind="stable")
    owner, place = node[order], place[order]
    left = np.cumsum(drawn[order]) - (np.cumsum(size) - size)[owner]
    left_sum = np.cumsum(total[order]) - (np.cumsum(whole) - whole)[owner]
    right, right_sum = size[owner] - left, whole[owner] - left_sum
    final = np.ones(len(owner), dtype=bool)
    final[:-1] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    usable = final & (np.minimum(left, right) >= least[owner])
    score = np.where(usable, left_sum ** 2 / np.maximum(left, 1) + right_sum ** 2 / np.maximum(right, 1), -1.0)
    nodes = np.arange(len(size))
    top = np.maximum.reduceat(score, np.searchsorted(owner, nodes))
    reached = np.flatnonzero(score == top[owner])
    return top, place[reached[np.searchsorted(owner[reached], nodes)]]


def grow_trees(places: np.ndarray, drawn: np.ndarray, total: np.ndarray, asked: np.ndarray,
               leaves: list[int], depth: int) -> np.ndarray:
    """Predictions of one tree for each leaf size, by depth (0 to ``depth``), leaf size and cell.

    ``places[f]`` holds the bin of each cell for feature f, ``drawn`` and ``total`` the
    number of drawn rows and the sum of their labels there. A node is split where that
    lowers the squared error most and leaves at least the leaf size on both sides (ties:
    first feature, then lowest bin). Only the branches of ``asked`` cells are grown.
    """
    cells, bins = len(drawn), int(places.max(initial=0)) + 1
    at = np.flatnonzero(np.tile((drawn > 0) | asked, len(leaves)))
    node, least = at // cells, np.asarray(leaves)
    out = np.zeros((depth + 1, len(leaves) * cells))
    for level in range(depth + 1):
        cell = at % cells
        n, s = drawn[cell], total[cell]
        size = np.bincount(node, n, minlength=len(least))
        whole = np.bincount(node, s, minlength=len(least))
        out[level] = out[level - 1]
        out[level, at] = (whole / np.maximum(size, 1))[node]
        if level == depth or not len(at):
            out[level:] = out[level]
            break
        best = whole ** 2 / np.maximum(size, 1) * (1 + 1e-9)
        feature, cut = np.full(len(least), -1), np.zeros(len(least), dtype=np.int64)
        for f, place in enumerate(places):
            score, last = _best_cuts(place[cell], node, bins, n, s, size, whole, least)
            better = score > best
            best[better], feature[better], cut[better] = score[better], f, last[better]
        node = 2 * node + (places[feature[node], cell] > cut[node])
        wanted = np.bincount(node, asked[cell], minlength=2 * len(least)) > 0
        stay = (np.repeat(feature, 2) >= 0)[node] & wanted[node]
        kept, node = np.unique(node[stay], return_inverse=True)
        at, least = at[stay], least[kept // 2]
    return out.reshape(depth + 1, len(leaves), cells)


def _tables_by_tree(batches):
    """The rows of each tree as one table, from batches that are sorted by tree."""
    held, current = [], None
    for batch in batches:
        tree = batch.column("tree").to_numpy()
        for begin, end in pairwise([0, *(np.flatnonzero(np.diff(tree)) + 1), len(tree)]):
            if begin == end:
                continue
            if held and tree[begin] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = tree[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def unseen_forest_predictions(rows: DataFrame, features: list[str], label: str, fold: str, leaves: list[int],
                              tree_counts: list[int], depths: list[int], bins: int = 128) -> DataFrame:
    """``rows`` once for each setting, with ``min_leaf``, ``trees``, ``max_depth`` and ``prediction``.

    A row with a fold is predicted by a forest that learned from the other folds, a row
    without one by a forest that learned from all folds; such rows teach nothing. Every
    tree draws its rows with replacement and may use all features at every split. Rows
    equal in all columns are drawn together. Draws follow from the rows alone, not from
    partitions.

    Features and label are non-null numbers. A feature is cut at up to ``bins`` - 1
    quantiles of the rows that teach, so what a task holds is bounded by the combinations
    of bins, not by the rows.
    """
    marks = [f"bin_{i}" for i in range(len(features))]
    numbers = rows.select("*", *(F.col(f).cast("double").alias(f"number_{i}") for i, f in enumerate(features)))
    inputs = [f"number_{i}" for i in range(len(features))]
    quantiles = numbers.where(F.col(fold).isNotNull()).approxQuantile(inputs, [i / bins for i in range(1, bins)], 0.001)
    splits = [[-float("inf"), *(sorted(set(q)) or [0.0]), float("inf")] for q in quantiles]
    placed = Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=marks).transform(numbers).drop(*inputs)
    placed = placed.withColumns({m: F.col(m).cast("int") for m in marks} | {"group": F.coalesce(fold, F.lit(NO_FOLD))})

    share = gcd(*tree_counts)
    share = max(n for n in range(1, MOST_TREES_A_TASK + 1) if share % n == 0)
    most, deepest = max(tree_counts), max(depths)
    drawn = placed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    times = _times_drawn(rows.columns, F.col("tree"))
    sums = (drawn.select("tree", "group", *marks, times.alias("times"), F.col(label).cast("double").alias("label"))
            .groupBy("tree", "group", *marks)
            .agg(F.sum("times").alias("drawn"), F.sum(F.col("times") * F.col("label")).alias("total")))

    def learn(batches):
        summed = None
        for table in _tables_by_tree(batches):
            group, count, total = (table.column(c).to_numpy() for c in ("group", "drawn", "total"))
            places = np.stack([table.column(m).to_numpy() for m in marks]).astype(np.int64)
            found = np.zeros((len(leaves), len(depths), len(group)))
            for g in np.unique(group):
                asked = group == g
                taught = ~asked & (group != NO_FOLD)
                grown = grow_trees(places, count * taught, total * taught, asked, leaves, deepest)
                found[:, :, asked] = grown[depths][:, :, asked].transpose(1, 0, 2)
            summed = found if summed is None else summed + found
        if summed is not None:
            flat = summed.reshape(-1, len(group)).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(group), table.column("tree")[0].as_py() // share), pa.int32()), pa.array(group),
                 *(pa.array(p, pa.int32()) for p in places), pa.array(list(flat), pa.list_(pa.float64()))],
                ["part", "group", *marks, "sums"])

    # Every tree has the same cells, in the same order, so the predictions of a task's trees can be added up.
    grown = (sums.repartitionById(most // share, F.floor(F.col("tree") / share).cast("int"))
             .sortWithinPartitions("tree", "group", *marks)
             .mapInArrow(learn, f"part int, group int, {', '.join(f'{m} int' for m in marks)}, sums array<double>"))
    settings = F.array(*(F.struct(F.lit(leaf).alias("min_leaf"), F.lit(d).alias("max_depth")) for leaf in leaves for d in depths))
    means = [F.struct(F.lit(n).alias("trees"), (F.sum(F.when(F.col("part") < n // share, F.col("sum"))) / n).alias("prediction"))
             for n in tree_counts]
    predicted = (grown.select("part", "group", *marks, F.posexplode("sums").alias("setting", "sum"))
                 .groupBy("group", *marks, "setting").agg(F.array(*means).alias("means"))
                 .select("group", *marks, F.get(settings, F.col("setting")).alias("at"), F.explode("means").alias("mean"))
                 .select("group", *marks, "at.*", "mean.*"))
    return placed.join(predicted, ["group", *marks]).select(
        *rows.columns, "min_leaf", "trees", "max_depth", "prediction")
