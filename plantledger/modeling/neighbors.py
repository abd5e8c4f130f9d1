"""Exact k-nearest-neighbour search by a banded equi-join, and its approximate LSH variant.

Comparing every query with every reference row does not scale, so the exact search
joins each query only with the references of nearby buckets of one "band" feature:

0. References with equal features are equally far from any query, so only the first k of
   them in tie-break order can be neighbours; the others are left out.
1. Reference rows are bucketed on the band feature at approximate quantiles, so every
   bucket holds about ``rows_per_bucket`` rows of each group, however many rows there are.
2. A first join with the query's own and adjacent buckets gives at least k candidates
   for almost every query; the k-th smallest candidate distance r bounds the true k-th
   neighbour distance from above.
3. Every reference within distance r differs from the query by at most r in the band
   feature, so a second join with the buckets covering [b - r, b + r] finds all true
   neighbours (and every row tied with the k-th). A query with fewer than k candidates
   in step 2 searches every bucket of its group.

Ranks break distance ties by the reference's tie-break columns. Both joins are
equi-joins on (group, bucket); no pair outside the band is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantledger.session import materialize


def _squared_distance(features) -> Column:
    total = None
    for f in features:
        diff = F.col(f"q_{f}").cast("double") - F.col(f"r_{f}").cast("double")
        term = diff * diff
        total = term if total is None else total + term
    return total


def _bucketize(df: DataFrame, column: str, out: str, splits: list[float]) -> DataFrame:
    """Bucket index of ``column``: the number of inner splits at or below the value.

    MLlib's Bucketizer finds it by binary search; a null value gets a null bucket.
    """
    if not splits:
        return df.withColumn(out, F.when(F.col(column).isNotNull(), F.lit(0)))
    from pyspark.ml.feature import Bucketizer

    full = [float("-inf")] + [float(x) for x in splits] + [float("inf")]
    tmp = f"{out}__d"
    bucketed = Bucketizer(splits=full, inputCol=column, outputCol=tmp, handleInvalid="keep").transform(df)
    return bucketed.withColumn(out, F.when(F.col(column).isNotNull(), F.col(tmp).cast("int"))).drop(tmp)


def first_of_each_point(references: DataFrame, features, tiebreak, k: int, group: str | None = None) -> DataFrame:
    """The references without those that k others of equal features (and group) precede in tie-break order."""
    w = Window.partitionBy(*([group] if group else []), *features).orderBy(*tiebreak)
    return references.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= k).drop("_place")


def nearest_neighbours(queries: DataFrame, references: DataFrame, features, label: str, k: int,
                       query_key, reference_tiebreak, group: str | None = None,
                       band: str | None = None, rows_per_bucket: int = 64) -> DataFrame:
    """The k nearest references of every query, exactly, as (query key..., rank, label).

    ``group`` (optional) restricts matches to references with the same group value, as
    cross-validation needs. ``band`` is the feature used for bucketing (by default the
    one with the widest range).
    """
    features = list(features)
    query_key = list(query_key)
    tiebreak = list(reference_tiebreak)
    spark = queries.sparkSession
    kept = list(dict.fromkeys([*([group] if group else []), *features, *tiebreak, label]))
    references = materialize(first_of_each_point(references.select(*kept), features, tiebreak, k, group),
                             spark, "neighbour_references")
    stats = references.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(group) if group else F.lit(0)).alias("_groups"),
        *[(F.max(F.col(f).cast("double")) - F.min(F.col(f).cast("double"))).alias(f) for f in features]).first()
    if band is None:
        band = max(features, key=lambda f: stats[f] or 0.0)
    n_refs = stats["_rows"]
    if n_refs == 0:
        return spark.createDataFrame([], "rank int").select(
            *[F.lit(None).alias(c) for c in query_key], "rank", F.lit(None).cast("double").alias(label))
    n_buckets = max(1, n_refs // (max(rows_per_bucket, k) * max(1, stats["_groups"])))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    splits = sorted(set(references.approxQuantile(band, probs, min(0.001, 0.25 / n_buckets)))) if probs else []
    n_buckets = len(splits) + 1

    refs = _bucketize(references.select(
        *([F.col(group).alias("g")] if group else []),
        *[F.col(f).cast("double").alias(f"r_{f}") for f in features],
        *[F.col(c).alias(f"t_{c}") for c in tiebreak],
        F.col(label).cast("double").alias("r_label"),
    ), f"r_{band}", "bucket", splits)
    qs = _bucketize(queries.select(
        *([F.col(group).alias("g")] if group else []),
        *[F.col(c).alias(f"k_{c}") for c in query_key],
        *[F.col(f).cast("double").alias(f"q_{f}") for f in features],
    ), f"q_{band}", "q_bucket", splits)
    join_keys = (["g"] if group else []) + ["bucket"]
    qkey = [f"k_{c}" for c in query_key]
    order = [F.col("d2")] + [F.col(f"t_{c}") for c in tiebreak]

    # Step 2: own and adjacent buckets.
    near = qs.withColumn(
        "bucket", F.explode(F.sequence(F.greatest(F.col("q_bucket") - 1, F.lit(0)),
                                       F.least(F.col("q_bucket") + 1, F.lit(n_buckets - 1))))
    )
    first = near.join(refs, join_keys).withColumn("d2", _squared_distance(features))
    w = Window.partitionBy(*qkey).orderBy(*order)
    radius = (
        first.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .groupBy(*qkey)
        .agg(F.max("d2").alias("r2"), F.count(F.lit(1)).alias("found"))
    )
    # Step 3: every bucket that can hold a reference within the radius.
    bounded = (
        qs.join(radius, qkey, "left")
        .withColumn("r", F.when(F.col("found") >= k, F.sqrt("r2")))
        .withColumn("band_lo", F.col(f"q_{band}") - F.col("r"))
        .withColumn("band_hi", F.col(f"q_{band}") + F.col("r"))
    )
    bounded = _bucketize(_bucketize(bounded, "band_lo", "b_lo", splits), "band_hi", "b_hi", splits)
    lo = F.coalesce(F.col("b_lo"), F.lit(0))
    hi = F.coalesce(F.col("b_hi"), F.lit(n_buckets - 1))
    wide = bounded.withColumn("bucket", F.explode(F.sequence(lo, hi)))
    second = (
        wide.join(refs, join_keys)
        .withColumn("d2", _squared_distance(features))
        .where(F.col("r").isNull() | (F.col("d2") <= F.col("r2")))
    )
    ranked = second.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*[F.col(f"k_{c}").alias(c) for c in query_key],
                         F.col("rank").cast("int").alias("rank"), F.col("r_label").alias(label))


def knn_predict(neighbours: DataFrame, query_key, label: str, k: int) -> DataFrame:
    """Mean label of the first min(k, available) neighbours of each query."""
    return (
        neighbours.where(F.col("rank") <= k)
        .groupBy(*query_key)
        .agg(F.avg(label).alias("prediction"))
    )


def knn_predict_all_k(neighbours: DataFrame, query_key, label: str, ks) -> DataFrame:
    """Predictions for every k in ``ks`` from one neighbour list ranked to max(ks).

    A running mean over the ranked neighbours gives the mean of the first j labels;
    each k takes j = min(k, neighbours available).
    """
    ks = list(ks)
    w = Window.partitionBy(*query_key).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    running = neighbours.withColumn("mean_j", F.avg(label).over(w))
    per_query = running.groupBy(*query_key).agg(
        F.sort_array(F.collect_list(F.struct("rank", "mean_j"))).alias("means")
    )
    ks_col = F.array(*[F.lit(int(x)) for x in ks])
    return (
        per_query.withColumn("k", F.explode(ks_col))
        .select(*query_key, "k",
                F.element_at("means", F.least(F.col("k"), F.size("means")))["mean_j"].alias("prediction"))
    )


def lsh_neighbours(queries: DataFrame, references: DataFrame, features, label: str, k: int,
                   query_key, reference_tiebreak, threshold: float, bucket_length: float,
                   num_tables: int = 3, seed: int = 42) -> DataFrame:
    """Approximate neighbours: candidate pairs from random-projection LSH within ``threshold``.

    MLlib's ``approxSimilarityJoin`` hashes both sides into buckets and compares only
    rows that share a bucket in some table; the closest k candidates are kept.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH, VectorAssembler

    query_key = list(query_key)
    tiebreak = list(reference_tiebreak)
    assembler = VectorAssembler(inputCols=list(features), outputCol="v")
    q = assembler.transform(queries.select(*query_key, *[F.col(f).cast("double").alias(f) for f in features
                                                         if f not in query_key]))
    r = assembler.transform(references.select(*tiebreak, F.col(label).cast("double").alias("_label"),
                                              *[F.col(f).cast("double").alias(f) for f in features
                                                if f not in tiebreak]))
    lsh = BucketedRandomProjectionLSH(inputCol="v", outputCol="hashes", bucketLength=bucket_length,
                                      numHashTables=num_tables, seed=seed).fit(r)
    pairs = lsh.approxSimilarityJoin(q, r, threshold, distCol="dist")
    flat = pairs.select(*[F.col(f"datasetA.{c}").alias(c) for c in query_key],
                        *[F.col(f"datasetB.{c}").alias(f"t_{c}") for c in tiebreak],
                        F.col("datasetB._label").alias(label), "dist")
    w = Window.partitionBy(*query_key).orderBy("dist", *[f"t_{c}" for c in tiebreak])
    return (flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*query_key, F.col("rank").cast("int"), label))
