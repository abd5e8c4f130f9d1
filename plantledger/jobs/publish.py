"""Publishable copies of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantledger.operators.anonymise import CodeBook, check_key_table
from plantledger.plans.settlements import SETTLEMENT_COLUMNS
from plantledger.session import materialize, work_path
from plantledger.sources.tables import LedgerInputs

#: The set of codes behind each replaced column. Units are the same plants in all three sources.
CODE_SETS = {
    "settlements": {"id_upr": "unit", "id_sociedad_agente": "agent", "id_contrato_bilateral": "contract"},
    "waste_entries": {"id_nodo": "unit"},
    "cost_balances": {"id_upr": "unit", "id_e4e_nodo": "node", "id_central": "plant"},
}


def anonymised_sources(spark: SparkSession, folder: str, path: str | None = None, keys_path: str | None = None) -> DataFrame:
    """The settlement lines with invented codes for plants, agents and contracts.

    Writes all three sources under ``path``, as tables that the ledger jobs can read, and
    the key table of old and new codes to ``keys_path``, which must stay private.
    """
    inputs, book = LedgerInputs(spark, folder), CodeBook()
    path = path or work_path(spark, "anonymised_sources")
    sources = {name: inputs.table(name) for name in CODE_SETS}
    keys = book.key_table([(sources[name], sets) for name, sets in CODE_SETS.items()])
    check_key_table(materialize(keys, spark, "anonymised_keys", keys_path))
    for name, sets in CODE_SETS.items():
        book.anonymise(sources[name], sets).write.parquet(f"{path}/{name}.parquet")
    return LedgerInputs(spark, path).settlements().select(*SETTLEMENT_COLUMNS)
