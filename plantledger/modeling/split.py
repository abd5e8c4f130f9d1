"""Seeded hold-out split and folds that depend only on a row's key.

h = the first 8 hex digits of md5(key || '|' || month) read as an unsigned integer; a
row is a test row when h mod 10 = 0, otherwise a training row of fold (h div 10) mod
``folds``. The assignment is the same on every run, partitioning and cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def split_hash(key: str = "unit", month: str = "month") -> Column:
    text = F.concat(F.col(key).cast("string"), F.lit("|"), F.col(month).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def assign_split(df: DataFrame, key: str = "unit", month: str = "month", folds: int = 5) -> DataFrame:
    h = split_hash(key, month)
    return (
        df.withColumn("_h", h)
        .withColumn("is_test", F.col("_h") % 10 == 0)
        .withColumn("fold", F.when(~F.col("is_test"), (F.floor(F.col("_h") / 10) % folds).cast("int")))
        .drop("_h")
    )
