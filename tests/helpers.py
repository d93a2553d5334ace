"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(sf_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        rows.append(tuple(vals))
    return cols, rows


def assert_same_rows(df, sql: str, sf_dir: str, rel: float = 1e-9, abs_: float = 1e-9,
                     key: list[str] | None = None):
    """Spark frame and DuckDB query hold the same rows (as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sf_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_rows = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if key:
        idx = [s_cols.index(k) for k in key]
        d_by_key = {tuple(r[i] for i in idx): r for r in d_rows}
        pairs = [(r, d_by_key.get(tuple(r[i] for i in idx))) for r in s_rows]
    else:
        pairs = list(zip(s_rows, d_rows))
    bad = [(a, b) for a, b in pairs if b is None or not all(_close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
