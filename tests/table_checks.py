"""Comparison of row sets with each other and with DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

TABLES = ["us_cities", "presc_drug", "presc_registry", "rx_fills", "patient_fills", "drug_catalog"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            out.append((1, float(f"{v:.3g}")))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(_norm(v))))
    return tuple(out)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(actual, expected, digits=6):
    """Compare two row multisets, floats with a relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    e = sorted((tuple(r) for r in expected), key=_sort_key)
    if len(a) == len(e) and all(
        len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, e)
    ):
        return
    ca, ce = norm_rows(actual, digits), norm_rows(expected, digits)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    raise AssertionError(
        f"rows differ: {len(a)} actual vs {len(e)} expected; missing {missing}; unexpected {extra}"
    )
