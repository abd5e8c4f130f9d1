"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["settlements", "waste_entries", "cost_balances", "concepts", "technologies"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    con.execute("set TimeZone = 'UTC'")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9):
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in names] == [n.lower() for n in spark_df.columns], (names, spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalised(actual, digits), normalised(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
