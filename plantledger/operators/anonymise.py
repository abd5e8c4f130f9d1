"""Replacement of codes by invented ones that only the holder of a key table can turn back.

A new code is a keyed hash of the old one. The key is drawn at random for each run and
never stored, so the codes can't be worked out from the old ones. Every task computes the
same code for the same text, so the large tables need no join and no shuffle.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


class CodeBook:
    """Invented codes for one run. Each set of codes has its own; a set may cover several columns."""

    def __init__(self):
        self._key = secrets.token_bytes(32)

    def code(self, code_set: str, old: str) -> str:
        return hmac.new(self._key, f"{code_set}\0{old}".encode(), hashlib.sha256).hexdigest()[:32].upper()

    def replaced(self, column: str, code_set: str) -> Column:
        """The column with new codes. Null and empty text stay."""

        @F.pandas_udf("string")
        def replace(old: pd.Series) -> pd.Series:
            known = {text: self.code(code_set, text) if text else text for text in old.dropna().unique()}
            return old.map(known).astype(object).where(old.notna(), None)

        return replace(F.col(column))

    def anonymise(self, table: DataFrame, sets: Mapping[str, str]) -> DataFrame:
        """``table`` with new codes in the columns that ``sets`` maps to their sets."""
        return table.withColumns({column: self.replaced(column, code_set) for column, code_set in sets.items()})

    def key_table(self, sources: list[tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
        """(``code_set``, ``old``, ``new``) of every code in the given columns."""
        codes = []
        for table, sets in sources:
            pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("code_set"), F.col(c).alias("old")) for c, s in sets.items()]))
            codes.append(table.select(pairs.alias("code")).select("code.*").where("old != ''").distinct())
        distinct = reduce(DataFrame.unionByName, codes).distinct()

        @F.pandas_udf("string")
        def name(code_set: pd.Series, old: pd.Series) -> pd.Series:
            return pd.Series([self.code(s, o) for s, o in zip(code_set, old)], dtype=object)

        return distinct.withColumn("new", name("code_set", "old"))


def check_key_table(keys: DataFrame) -> None:
    """Raise unless the new codes of a stored key table are one to one and none of them is an old code."""
    twice = keys.groupBy("code_set", "new").count().where("count > 1")
    known = keys.select("new").join(keys.select(F.col("old").alias("new")), "new", "left_semi")
    if not (twice.isEmpty() and known.isEmpty()):
        raise AssertionError("an invented code is taken; run again with a new key")


def restore_codes(table: DataFrame, keys: DataFrame, sets: Mapping[str, str]) -> DataFrame:
    """Undo :meth:`CodeBook.anonymise` with the key table."""
    columns = table.columns
    for column, code_set in sets.items():
        back = keys.where(F.col("code_set") == code_set).select(F.col("new").alias(column), F.col("old").alias("old_code"))
        table = table.join(back, column, "left").withColumn(column, F.coalesce("old_code", column)).drop("old_code")
    return table.select(columns)
