"""Comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_views(folder: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def rows_close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, con, sql, ordered=False, rel=1e-9, abs_tol=1e-9, key_cols=None):
    """Assert that a Spark DataFrame and a DuckDB query return the same rows.

    Columns are matched by name. Without ``ordered``, rows compare as
    multisets, matched after sorting on ``key_cols`` (all columns by default).
    """
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp_raw = res.fetchall()
    assert [c.lower() for c in exp_cols] == [c.lower() for c in got_cols], (exp_cols, got_cols)
    exp = [tuple(_norm(v) for v in r) for r in exp_raw]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} expected"
    if not ordered:
        idx = [got_cols.index(k) for k in key_cols] if key_cols else list(range(len(got_cols)))
        def sk(r):
            return _key([r[i] for i in idx])

        got = sorted(got, key=sk)
        exp = sorted(exp, key=sk)
    for g, e in zip(got, exp):
        for name, a, b in zip(got_cols, g, e):
            assert rows_close(a, b, rel, abs_tol), f"column {name}: {a!r} != {b!r}\nrow {g}\nexpected {e}"
