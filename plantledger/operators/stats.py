"""Statistical operators over DataFrames: profiles, quantiles, z-scores, correlations, histograms.

Every operator runs as Spark aggregations over the whole input. Only fitted
statistics (a handful of numbers per column) come back to the driver, where they are
turned into literals of the next plan, as a fitted scaler would be.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type, rows, nulls and distinct non-null values.

    Row and null counts come from one aggregation. Distinct counts come from one
    unpivot of (position, value text) pairs, de-duplicated by a shuffle aggregation that
    combines map-side, so no column's values are gathered into a single task.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"`{f.name}`").cast("string").alias("v"))
        for i, f in enumerate(fields)
    ]))
    distinct = (
        df.select(pairs.alias("p"))
        .select("p.position", "p.v")
        .where(F.col("v").isNotNull())
        .distinct()
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    stack = "stack({}, {}) as (position, non_null)".format(
        len(fields), ", ".join(f"{i + 1}, c{i}" for i in range(len(fields)))
    )
    per_column = counts.select("rows", F.expr(stack))
    return (
        meta.join(per_column, "position")
        .join(distinct, "position", "left")
        .select(
            F.col("position").cast("int"),
            "column_name",
            "data_type",
            F.col("rows").cast("long"),
            (F.col("rows") - F.col("non_null")).cast("long").alias("nulls"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


def approx_describe(df: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max and approximate quartiles of numeric columns, in one pass.

    ``percentile_approx`` keeps a mergeable sketch per task; with ``accuracy`` a
    returned value's rank is within ``count / accuracy`` of the exact rank.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").cast("long").alias("count"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
        )
        for c in columns
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def exact_quantiles(df: DataFrame, column: str, probabilities) -> dict[float, float | None]:
    """Exact quantiles with linear interpolation at position p * (n - 1), ascending from 0.

    The values are range-partitioned by a distributed sort; each row's global rank is
    its rank within its sorted partition plus the sizes of the partitions before it.
    Only the rows at the wanted ranks come back to the driver.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    ordered = values.orderBy("x").withColumn("pid", F.spark_partition_id())
    ordered = ordered.persist()
    try:
        sizes = ordered.groupBy("pid").count().collect()
        n = sum(r["count"] for r in sizes)
        if n == 0:
            return {p: None for p in probabilities}
        offsets, running = {}, 0
        for r in sorted(sizes, key=lambda r: r["pid"]):
            offsets[r["pid"]] = running
            running += r["count"]
        wanted = set()
        for p in probabilities:
            pos = p * (n - 1)
            wanted.update({int(pos // 1), min(int(pos // 1) + 1, n - 1)})
        spark = df.sparkSession
        offset_df = spark.createDataFrame(list(offsets.items()), "pid int, offset long")
        within = Window.partitionBy("pid").orderBy("x")
        ranked = (
            ordered.withColumn("r", F.row_number().over(within) - 1)
            .join(F.broadcast(offset_df), "pid")
            .select((F.col("r") + F.col("offset")).alias("rank"), "x")
            .where(F.col("rank").isin(*sorted(wanted)))
        )
        at = {r["rank"]: r["x"] for r in ranked.collect()}
    finally:
        ordered.unpersist()
    out = {}
    for p in probabilities:
        pos = p * (n - 1)
        lo = int(pos // 1)
        hi = min(lo + 1, n - 1)
        frac = pos - lo
        out[p] = at[lo] + (at[hi] - at[lo]) * frac if frac else at[lo]
    return out


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """count, mean, std (sample), min, 25%, 50%, 75% (exact, interpolated) and max of a column."""
    x = F.col(column).cast("double")
    row = df.agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
    ).first()
    q = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    std = row["std"] if row["count"] and row["count"] >= 2 else None
    stats = [
        ("count", float(row["count"])), ("mean", row["mean"]), ("std", std), ("min", row["min"]),
        ("25%", q[0.25]), ("50%", q[0.5]), ("75%", q[0.75]), ("max", row["max"]),
    ]
    return df.sparkSession.createDataFrame(stats, "statistic string, value double")


def fit_moments(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in columns}


def zscore(column: str, mean: float | None, std: float | None, digits: int = 9):
    """(x - mean) / std rounded to ``digits``; null when the deviation is 0 or unknown."""
    if mean is None or not std:
        return F.lit(None).cast("double")
    return F.round((F.col(column).cast("double") - F.lit(mean)) / F.lit(std), digits)


def zscore_filter(df: DataFrame, columns, bound: float = 2.0, digits: int = 9) -> DataFrame:
    """Keep rows whose |z| is below ``bound`` in every column, with statistics fitted once.

    A column with zero deviation rejects nothing. z is rounded so that the comparison
    does not depend on the summation order of the statistics.
    """
    moments = fit_moments(df, columns)
    keep = F.lit(True)
    for c in columns:
        mean, std = moments[c]
        if mean is None or not std:
            continue
        keep = keep & (F.abs(zscore(c, mean, std, digits)) < bound)
    return df.where(keep)


def correlation_long(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, equal pairs included.

    The first pass fits the column means; the second assembles the centred columns
    into one vector per row and lets MLlib's ``Correlation`` tree-aggregate their
    co-moment matrix (one pass, combined per task). Centring keeps the co-moments free
    of cancellation. r is null where either column is constant, and r(a, b) = r(b, a).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(columns)
    moments = fit_moments(df, cols)
    centred = df.select(*[
        (F.col(c).cast("double") - F.lit(moments[c][0] or 0.0)).alias(f"d{i}") for i, c in enumerate(cols)
    ])
    vectors = VectorAssembler(inputCols=[f"d{i}" for i in range(len(cols))], outputCol="v",
                              handleInvalid="keep").transform(centred).select("v")
    matrix = Correlation.corr(vectors, "v", "pearson").first()[0].toArray()
    rows = []
    constant = {c for c in cols if not moments[c][1]}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            r = float(matrix[lo][hi])
            # MLlib puts 1.0 on the diagonal even for a constant column; r is undefined there.
            undefined = a in constant or b in constant or math.isnan(r)
            rows.append((a, b, None if undefined else r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram between the column's min and max, empty bins included.

    Bin b holds lower <= x < upper, the last bin also x = max; when every value is equal
    bin 1 holds them all with width 0. The bounds come from one aggregation and the
    counts from a second, map-side combined.
    """
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows long")
    width = (hi - lo) / bins
    if width > 0:
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                   F.lit(1)), F.lit(bins))
        lower = F.lit(lo) + (guess - 1) * F.lit(width)
        upper = F.lit(lo) + guess * F.lit(width)
        # Settle floating-point ties so that a value's bin agrees with the printed bounds.
        bin_of = (
            F.when((x < lower) & (guess > 1), guess - 1)
            .when((x >= upper) & (guess < bins), guess + 1)
            .otherwise(guess)
        )
    else:
        bin_of = F.lit(1)
    counts = df.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )
