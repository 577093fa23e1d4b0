"""Turn Spark and DuckDB result rows into comparable, order-free multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("order_lines", "product_records", "landing_files", "object_listings")


def canon_value(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon_value(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon_value(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon_value(x, digits) for x in v)
    return v


def canon_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(canon_value(x, digits) for x in r) for r in rows)


def duckdb_connection(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only spark: {str(only_a)[:1500]}\nonly sql: {str(only_b)[:1500]}"
