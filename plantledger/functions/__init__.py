"""Column expressions shared by the jobs: dates, decimal text and concept names."""

from plantledger.functions.dates import (
    month_key,
    month_start,
    parse_dmy_date,
    parse_dmy_timestamp,
    previous_month_key,
    split_month_key,
)
from plantledger.functions.names import concept_column
from plantledger.functions.numbers import (
    format_decimal,
    negate_amount,
    parse_decimal,
    sum_columns,
    truncate_to_integer,
)

__all__ = [
    "concept_column",
    "format_decimal",
    "month_key",
    "month_start",
    "negate_amount",
    "parse_decimal",
    "parse_dmy_date",
    "parse_dmy_timestamp",
    "previous_month_key",
    "split_month_key",
    "sum_columns",
    "truncate_to_integer",
]
