"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_counted(rows: DataFrame, table: DataFrame, key: str, weight: str, most: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, in which ``key`` is unique.

    ``weight`` is a column of ``table`` that grows with the rows of a key. Keys above one
    ``most``-th of all weight are broadcast: there are fewer than ``most`` of them,
    whatever the size of the table. The others are shuffled and none of them is large.
    Both inputs are read twice, so pass stored tables.
    """
    total = table.agg(F.sum(F.col(weight).cast("decimal(38,0)"))).first()[0] or 0
    heavy = F.col(weight) * F.lit(most) > F.lit(int(total)).cast("decimal(38,0)")
    hot = F.broadcast(table.where(heavy))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(table.where(~heavy), key))
