"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["order_lines", "upload_lines", "products", "factories", "destinations"]


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, str(_norm(row[i]))) for i in idx)


def assert_same(df, tables_dir: str, sql: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns (names and order), same row count, and equal rows matched by ``keys``."""
    want_cols, want = run_sql(tables_dir, sql)
    got_rows = df.collect()
    got_cols = df.columns
    assert got_cols == want_cols, f"columns differ:\n spark {got_cols}\n sql   {want_cols}"
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    idx = [got_cols.index(k) for k in keys] if keys else list(range(len(got_cols)))
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    for g, w in zip(got, want):
        for c, a, b in zip(got_cols, g, w):
            assert _close(a, b, rel, abs_), f"column {c}: spark {a!r} vs sql {b!r}\n row spark {g}\n row sql   {w}"
