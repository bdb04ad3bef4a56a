"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("rental", "inventory", "film", "film_category", "category", "film_actor", "actor")


def duck_connection(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def same_rows(got: list[tuple], want: list[tuple], digits: int = 9) -> tuple[bool, str]:
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    w = Counter(tuple(_norm(v, digits) for v in r) for r in want)
    if g == w:
        return True, ""
    extra = list((g - w).items())[:5]
    missing = list((w - g).items())[:5]
    return False, (f"{sum(g.values())} rows vs {sum(w.values())} expected; "
                   f"unexpected {extra}; missing {missing}")
