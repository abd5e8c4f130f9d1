"""The ledger chain from raw tables to model inputs, built lazily for one input folder.

Each property is a lazy DataFrame; Spark plans, prunes and pushes filters down to the
Parquet scans only when a job acts on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantledger.plans import costs, ledger, margins, settlements
from plantledger.session import materialize
from plantledger.sources.tables import LedgerInputs


class LedgerChain:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = LedgerInputs(spark, folder)

    @property
    def catalog(self):
        return self.inputs.catalog

    @cached_property
    def settlement_totals(self) -> DataFrame:
        """Monthly totals of both measures from one scan of the settlement lines (lazy)."""
        lines = settlements.studied_lines(settlements.conform_lines(self.inputs.settlements()))
        return settlements.monthly_totals(lines)

    @cached_property
    def stored_settlement_totals(self) -> DataFrame:
        """The monthly totals written once and read back, for plans with several consumers.

        The euro ledger, the energy ledger and its market list each prune different
        aggregate columns, which stops Spark from reusing one exchange; without the
        written table every consumer would scan the settlement lines again.
        """
        return materialize(self.settlement_totals, self.spark, "settlement_totals")

    @cached_property
    def amounts(self) -> DataFrame:
        return settlements.amounts_from_totals(self.stored_settlement_totals)

    @cached_property
    def energy(self) -> DataFrame:
        return settlements.energy_from_totals(self.stored_settlement_totals)

    @cached_property
    def amounts_only(self) -> DataFrame:
        """The euro ledger alone, one lazy scan; for jobs that read nothing else."""
        return settlements.amounts_from_totals(self.settlement_totals)

    @cached_property
    def waste(self) -> DataFrame:
        return costs.waste_costs(self.inputs.waste_entries())

    @cached_property
    def accounting(self) -> DataFrame:
        """Monthly cost movements, written once: the ledger and its checks read them several times."""
        moved = costs.accounting_costs(self.inputs.cost_balances(), self.inputs.denied())
        return materialize(moved, self.spark, "accounting_costs")

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.integrated_ledger(self.accounting, self.amounts, self.waste)

    @cached_property
    def stored_ledger(self) -> DataFrame:
        """The integrated ledger written once and read back, for jobs that read it more than once."""
        return materialize(self.ledger, self.spark, "integrated_ledger")

    @cached_property
    def model_table(self) -> DataFrame:
        return ledger.model_table(self.ledger, self.energy, self.catalog)

    @cached_property
    def stored_model_table(self) -> DataFrame:
        """The wide table written once and read back.

        Margin, cost and model jobs make several passes (fitting statistics, then
        filtering; fitting models, then scoring); reading the written table keeps each
        pass from recomputing the ledger from the raw sources and cuts the lineage.
        """
        return materialize(self.model_table, self.spark, "model_table")

    @cached_property
    def margins(self) -> DataFrame:
        return margins.integral_margin(self.stored_model_table, self.catalog)

    @cached_property
    def costs(self) -> DataFrame:
        return margins.integral_costs(self.stored_model_table, self.catalog)

    @cached_property
    def training(self) -> DataFrame:
        return margins.cost_training_set(self.costs)

    @cached_property
    def forecast(self) -> DataFrame:
        return margins.forecast_features(self.costs)
