"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb

from urbanlens import plans, streaming

TABLES = [
    "listing_rows", "ad_pages", "vacancy_rows", "api_pages", "bus_routes", "route_lines", "card_fetches", "page_fetches", "events",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel=1e-9):
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        ok = all(close(x, y, rel=rel) for x, y in zip(ra, rb))
        assert ok, f"rows differ:\n  spark: {ra}\n  duckdb: {rb}"


def find_query(name: str):
    """The library's query of that name, whichever module holds it."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            query = getattr(importlib.import_module(module.name), name, None)
            if callable(query):
                return query
    raise LookupError(name)
