"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable form: NaN kept apart from null, arrays as tuples, timestamps naive."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(v, digits: int = 3):
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, tuple):
        return tuple(_key(x, digits) for x in v)
    return v


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, data_dir: str):
    cols = spark_df.columns
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    names, raw = duckdb_rows(sql, data_dir)
    assert sorted(c.lower() for c in cols) == sorted(c.lower() for c in names), (cols, names)
    idx = [names.index(c) for c in cols]
    want = [tuple(norm(r[i]) for i in idx) for r in raw]
    got = sorted(got, key=lambda r: repr(_key(r)))
    want = sorted(want, key=lambda r: repr(_key(r)))
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    diff = [(x, y) for x, y in zip(got, want) if not same(x, y)]
    assert not diff, diff[:5]
