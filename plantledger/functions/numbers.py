"""Decimal text parsing and formatting, truncation and row-wise sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

LEDGER_DECIMAL = "decimal(38,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text, decimal_type: str = "decimal(28,6)") -> Column:
    """Dot- or comma-decimal text to an exact decimal.

    Surrounding spaces are trimmed and exponents are accepted; blank, ``NA`` and any
    other unreadable text give null.
    """
    cleaned = F.translate(F.trim(_col(text)), ",", ".")
    return cleaned.try_cast(decimal_type)


def format_decimal(value, mark: str = ",") -> Column:
    """Exact decimal to plain text with the given decimal mark and no thousands mark."""
    text = _col(value).cast("string")
    return F.translate(text, ".", mark) if mark != "." else text


def truncate_to_integer(value) -> Column:
    """Missing as zero, then truncate toward zero into a 64-bit integer."""
    return F.coalesce(_col(value), F.lit(0)).cast("long")


def negate_amount(value) -> Column:
    """A positive cost as a ledger debit."""
    return -_col(value)


def sum_columns(columns, result_type: str | None = None) -> Column:
    """Add columns across a row, missing values counting as zero."""
    terms = [F.coalesce(_col(c), F.lit(0)) for c in columns]
    total = reduce(lambda a, b: a + b, terms) if terms else F.lit(0)
    return total.cast(result_type) if result_type else total
