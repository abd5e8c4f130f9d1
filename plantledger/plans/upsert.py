"""A monthly euro ledger kept current by merging late-loaded settlement lines by key.

The ledger is stored as sums per ledger key and load date, beside the number of lines
of each load date. A merge compares these numbers with the lines at hand and sums anew
every load date whose number has changed, so a line is never missed, whatever its load
stamp, and never counted twice. Each merge writes a new version; one without changes
writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantledger.plans.settlements import LEDGER_KEYS, amounts_from_totals, monthly_totals
from plantledger.sources import fs


def load_date() -> Column:
    return F.to_date("loaded_at")


class MonthlyLedgerStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _state_path(self) -> str:
        return f"{self.path}/state"

    def _state(self):
        if not fs.exists(self.spark, self._state_path):
            return None
        return (self.spark.read.parquet(self._state_path)
                .orderBy(F.col("version").desc()).limit(1).first())

    def current_version(self) -> int | None:
        state = self._state()
        return None if state is None else state["version"]

    def _table(self, name: str) -> DataFrame:
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no ledger has been built under {self.path}")
        return self.spark.read.parquet(f"{state['path']}/{name}")

    def read(self) -> DataFrame:
        """The monthly euro ledger over all load dates."""
        totals = self._table("sums").groupBy(*LEDGER_KEYS).agg(
            F.sum("euros").cast("decimal(29,2)").alias("euros"), F.sum("euro_lines").alias("euro_lines"))
        return amounts_from_totals(totals)

    def _commit(self, sums: DataFrame, counts: DataFrame, version: int) -> None:
        """Write a new version folder, then record it; an interrupted commit is never read."""
        path = f"{self.path}/ledger/v{version:06d}-{uuid.uuid4().hex[:8]}"
        sums.write.parquet(f"{path}/sums")
        counts.write.parquet(f"{path}/counts")
        state = self.spark.createDataFrame([(version, path)], "version int, path string")
        state.write.mode("append").parquet(self._state_path)

    @staticmethod
    def _sums(lines: DataFrame) -> DataFrame:
        return (monthly_totals(lines.withColumn("load_date", load_date()), by=("load_date",))
                .select("load_date", *LEDGER_KEYS, "euros", "euro_lines"))

    @staticmethod
    def _counts(lines: DataFrame) -> DataFrame:
        return lines.groupBy(load_date().alias("load_date")).agg(F.count(F.lit(1)).alias("lines"))

    def build(self, lines: DataFrame, cutoff: dt.datetime) -> None:
        """First version: the ledger of lines loaded at or before ``cutoff``.

        ``lines`` are studied settlement lines with ``loaded_at``; a line whose load
        stamp cannot be read counts as loaded at the start.
        """
        early = lines.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.lit(cutoff)))
        self._commit(self._sums(early), self._counts(early), 1)

    def merge(self, lines: DataFrame) -> bool:
        """Bring the ledger up to ``lines``, which hold all lines so far; False when nothing is new."""
        held = self._table("counts").withColumnRenamed("lines", "held")
        changed = (self._counts(lines).join(held.withColumnRenamed("load_date", "held_date"),
                                            F.col("load_date").eqNullSafe(F.col("held_date")), "left")
                   .where(~F.col("lines").eqNullSafe(F.col("held"))).select(F.col("load_date").alias("changed_date")))
        changed = self.spark.createDataFrame(changed.collect(), changed.schema)
        if changed.isEmpty():
            return False
        fresh = lines.join(changed, load_date().eqNullSafe(F.col("changed_date")), "left_semi")

        def kept(name: str) -> DataFrame:
            return self._table(name).join(changed, F.col("load_date").eqNullSafe(F.col("changed_date")), "left_anti")

        self._commit(kept("sums").unionByName(self._sums(fresh)), kept("counts").unionByName(self._counts(fresh)),
                     self.current_version() + 1)
        return True
