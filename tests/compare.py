"""Compare a Spark result with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime as dt
    v = _norm_inner(v)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _norm_inner(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        import datetime as dt
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, rel=1e-7, abs_tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-7, abs_tol=1e-7):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    gk = [tuple(r[cols.index(k)] for k in key) for r in g]
    assert len(set(gk)) == len(gk), "duplicate keys in result"
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r} in row {a}"
