"""Relational helpers with the null and tie semantics the ledger needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def without_denied(df: DataFrame, column: str, denied: DataFrame | None) -> DataFrame:
    """Rows whose value is not among the concepts of ``denied``; a missing value is kept."""
    if denied is None:
        return df
    return df.join(denied.select(F.col("concept").alias("denied_concept")),
                   F.col(column) == F.col("denied_concept"), "left_anti")


def recode_area(column: str, keep: str = "PORTUGAL", other: str = "ESPAÑA") -> Column:
    """``keep`` stays, any other text becomes ``other``, a missing area stays missing."""
    c = F.col(column)
    return F.when(c == keep, F.lit(keep)).when(c.isNotNull(), F.lit(other))


def nonblank(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & (c != "")


def sample_rows(df: DataFrame, n: int, seed: int, keys) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), each equally likely, the same for the same seed.

    Rows are ranked by a seeded hash of their key and the lowest n are taken, which
    Spark runs as a per-partition top-n followed by a small merge.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.orderBy(order, *keys).limit(n)


def top_rows(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows of a total order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def numbered_top(df: DataFrame, k: int, order, label: str, end: str = "end") -> DataFrame:
    """The first ``k`` rows of an order, labelled and numbered 1..k."""
    top = top_rows(df, k, order)
    w = Window.orderBy(*order)
    return top.withColumn(end, F.lit(label)).withColumn("position", F.row_number().over(w).cast("int"))


def exclude_rows(df: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Remove the rows whose key appears in ``rows``."""
    return df.join(rows.select(*keys), list(keys), "left_anti")


def ordinal_encode(df: DataFrame, column: str, order, out: str | None = None) -> DataFrame:
    """Number the categories of ``column`` 1..n in order of first appearance.

    "First" is the smallest value of the ``order`` columns among the category's rows; only
    the distinct categories (a dimension-sized set) are ranked, and the numbering is
    joined back.
    """
    out = out or f"{column}_code"
    order = list(order)
    first = df.groupBy(column).agg(F.min(F.struct(*order)).alias("_first"))
    numbered = first.select(column, F.row_number().over(Window.orderBy("_first", column)).cast("int").alias(out))
    return df.join(numbered, column, "left")


def one_hot(df: DataFrame, column: str, levels=None) -> DataFrame:
    """One 0/1 column per level of ``column`` (alphabetical, none dropped), named by the level.

    ``levels`` defaults to the column's distinct values, read once as a dimension.
    """
    if levels is None:
        levels = [r[0] for r in df.select(column).distinct().where(F.col(column).isNotNull()).collect()]
    out = df
    for level in sorted(levels):
        out = out.withColumn(str(level), (F.col(column) == F.lit(level)).cast("int"))
    return out
