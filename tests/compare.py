"""Multiset comparison of query results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("n", 0)
    return (type(v).__name__, v)


def _sort_key(row):
    out = []
    for tag, v in row:
        if tag == "f":
            v = ("nan",) if math.isnan(v) else (float(f"{v:.6g}"),)
        out.append((tag, repr(v) if tag not in ("t", "i", "int") else v))
    return tuple((t, str(v)) for t, v in out)


def _same(a, b, rel=1e-9, abs_=1e-12):
    (ta, va), (tb, vb) = a, b
    if ta == "f" or tb == "f":
        if ta == "n" or tb == "n":
            return ta == tb
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if ta == "d" and tb in ("d", "int", "i"):
        return decimal.Decimal(va) == decimal.Decimal(vb)
    return (ta, va) == (tb, vb)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(sql: str, folder: str, tables=("tick_messages", "quote_responses", "quote_requests", "raw_archive", "price_ticks", "candle_log")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.sql(sql)
    cols = res.columns
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def diff(actual, expected, limit=5):
    """Empty list when equal as multisets; otherwise a few differing rows."""
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems
