"""Access to the raw input tables of a ledger folder (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantledger.catalog import ConceptCatalog, denied_concepts, load_concept_catalog
from plantledger.plans.settlements import SETTLEMENT_SCHEMA


class LedgerInputs:
    """The raw tables of one input folder.

    ``settlements`` holds daily market settlement lines, ``waste_entries`` the rows of
    the nuclear-waste workbooks, ``cost_balances`` year-to-date accounting balances,
    ``concepts`` and ``technologies`` the two catalogues.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def settlements(self) -> DataFrame:
        """The settlement lines with their declared types; files that carry others fail the read."""
        return self.spark.read.schema(SETTLEMENT_SCHEMA).parquet(f"{self.folder}/settlements.parquet")

    def waste_entries(self) -> DataFrame:
        return self.table("waste_entries")

    def cost_balances(self) -> DataFrame:
        return self.table("cost_balances")

    def concepts(self) -> DataFrame:
        return self.table("concepts")

    def technologies(self) -> DataFrame:
        return self.table("technologies")

    def denied(self) -> DataFrame:
        return denied_concepts(self.concepts())

    @cached_property
    def catalog(self) -> ConceptCatalog:
        return load_concept_catalog(self.concepts())
