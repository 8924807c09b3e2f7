"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "companies", "customers", "products", "order_headers", "order_lines",
    "marketing_leads", "access_log", "http_status",
]


def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, str(_norm(x)) if x is not None else "") for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, numbers within a relative tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for u, v in zip(x, y):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"row {i}: {x} vs {y}"
                continue
            nu, nv = _norm(u), _norm(v)
            if nu[0] == "n" and nv[0] == "n":
                if not math.isclose(nu[1], nv[1], rel_tol=rel_tol, abs_tol=1e-9):
                    return False, f"row {i}: {x} vs {y}"
            elif nu != nv:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
