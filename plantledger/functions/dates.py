"""Day-first date parsing and ``yyyyMM`` month keys, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Day, month and four-digit year separated by '/', '-' or '.', each part padded or not,
# optionally followed by whitespace and a time that is ignored.
DAY_FIRST_PATTERN = r"^(\d{1,2}[/.-]\d{1,2}[/.-]\d{4})(\s|$)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_date(text) -> Column:
    """Day-first text to a date; text that is no real date (year-first, 30 February) is null.

    One regular expression isolates the date part; the separators are unified and the
    strict date parser rejects impossible days.
    """
    part = F.regexp_extract(_col(text), DAY_FIRST_PATTERN, 1)
    unified = F.translate(part, "-.", "//")
    return F.try_to_date(F.nullif(unified, F.lit("")), "d/M/yyyy")


def parse_dmy_timestamp(text, pattern: str = "dd/MM/yyyy HH:mm:ss") -> Column:
    """Fixed-pattern day-first timestamp text (load stamps); unreadable text is null."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def month_key(date) -> Column:
    """Date to the integer month key ``yyyyMM``."""
    date = _col(date)
    return (F.year(date) * 100 + F.month(date)).cast("int")


def month_start(key) -> Column:
    """Month key ``yyyyMM`` to the first day of that month; a bad key gives null."""
    return F.try_to_date(_col(key).cast("string"), "yyyyMM")


def split_month_key(key) -> tuple[Column, Column]:
    """Year and month of the year taken out of a ``yyyyMM`` key."""
    key = _col(key)
    return (F.floor(key / 100).cast("int"), (key % 100).cast("int"))


def previous_month_key(key) -> Column:
    """The month key one calendar month earlier (January steps back to December)."""
    key = _col(key)
    return F.when(key % 100 == 1, key - 89).otherwise(key - 1).cast("int")
