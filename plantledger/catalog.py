"""Fixed vocabularies of the ledger and the concept catalogue loader.

The studied technologies, companies and excluded markets are business configuration:
every job takes them as arguments and defaults to the values below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from plantledger.functions.names import concept_column

# Technology codes studied by the ledger, in the order that numbers them 1 to 8:
# nuclear, reservoir hydro, mixed pumping, pure pumping, natural gas, imported coal,
# domestic coal, black lignite.
TECHNOLOGIES = ("NC", "EB", "BX", "BP", "GN", "CI", "HN", "LN")

# Pumped-storage technologies, left out of the cost training rows.
PUMPED_STORAGE = ("BX", "BP")

# Companies whose settlements enter the ledger; the first is the studied company.
COMPANIES = ("EMPRESA1", "EMPRESA2", "EMPRESA3")
STUDIED_COMPANY = "EMPRESA1"
COMPETITORS = ("EMPRESA2", "EMPRESA3")

# Island-system markets excluded from the settlement ledger.
EXCLUDED_MARKETS = ("Energia SEIE", "G. Potencia SEIE")

# Areas of the accounting ledger; any other area text is recoded to the default.
AREA_PORTUGAL = "PORTUGAL"
DEFAULT_AREA = "ESPAÑA"

# Unit-of-measure tags of the ledger rows.
EUROS = "EUROS"
MWH = "MWH"


@dataclass(frozen=True)
class ConceptCatalog:
    """Concept codes of the wide model table, grouped as the catalogue declares them."""

    cost: tuple[str, ...]
    market: tuple[str, ...]

    @property
    def modelled(self) -> tuple[str, ...]:
        """Cost concepts, then market concepts: the columns of the wide table."""
        return self.cost + self.market

    def column(self, concept: str) -> str:
        return concept_column(concept)

    @property
    def modelled_columns(self) -> tuple[str, ...]:
        return tuple(concept_column(c) for c in self.modelled)

    @property
    def cost_columns(self) -> tuple[str, ...]:
        return tuple(concept_column(c) for c in self.cost)


def load_concept_catalog(concepts: DataFrame) -> ConceptCatalog:
    """Read the modelled concepts, which name the wide table's columns, to the driver.

    Within each kind, concepts are ordered by code in binary order so the wide table's
    columns do not depend on the file's row order.
    """
    rows = concepts.where(F.col("kind").isin("cost", "market")).select("concept", "kind").distinct().collect()
    cost = sorted({r.concept for r in rows if r.kind == "cost"}, key=lambda s: s.encode("utf-8"))
    market = sorted({r.concept for r in rows if r.kind == "market"}, key=lambda s: s.encode("utf-8"))
    catalog = ConceptCatalog(tuple(cost), tuple(market))
    names = catalog.modelled_columns
    if len(set(names)) != len(names):
        raise ValueError("two concepts map to the same column name")
    return catalog


def denied_concepts(concepts: DataFrame) -> DataFrame:
    """The concepts whose balances stay out of the ledger, one column ``concept``."""
    return concepts.where("denied").select("concept").distinct()


def technology_number(column) -> "F.Column":
    """Position of a technology code in TECHNOLOGIES, 1-based; null for other codes."""
    position = F.array_position(F.array(*[F.lit(t) for t in TECHNOLOGIES]), column)
    return F.when(position > 0, position.cast("int"))
