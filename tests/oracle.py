"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def canonical(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same(df, con, sql: str):
    cur = con.execute(sql)
    want = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert canonical(got) == canonical(want)


def assert_close(df, con, sql: str):
    """As assert_same for results whose first column is a key; numbers may differ by rounding."""
    cur = con.execute(sql)
    want = {r[0]: r for r in cur.fetchall()}
    assert df.columns == [d[0] for d in cur.description]
    rows = df.collect()
    got = {r[0]: tuple(r) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, row in got.items():
        for a, b in zip(row, want[key], strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (row, want[key])
