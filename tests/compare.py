"""Helpers to compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ["raw_scraped_data", "crawl_items", "crawl_runs", "stored_pages", "crawl_events",
          "metric_samples"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a, b, tol: float = 1e-6):
    """True when two row lists are equal as multisets, floats within `tol`."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    ra = sorted([tuple(_norm(v) for v in r) for r in a], key=_key)
    rb = sorted([tuple(_norm(v) for v in r) for r in b], key=_key)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) \
                    and not isinstance(u, bool) and not isinstance(v, bool):
                if abs(float(u) - float(v)) > tol * max(1.0, abs(float(u))):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
