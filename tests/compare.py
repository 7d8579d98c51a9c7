"""Compare a Spark result with expected-result SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "score_requests", "model_runs", "holdout_scores", "served_scores"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, str, bytes)) and not hasattr(v, "tolist") and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:.6g}")
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, data_dir: str, sql: str, sort_keys: list[str] | None = None,
                rel: float = 1e-6, abs_tol: float = 1e-6) -> int:
    """Multiset equality of a Spark DataFrame and the SQL result (float tolerance)."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"expected-result SQL lacks columns {missing}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if sort_keys:
        idx = [cols.index(k) for k in sort_keys]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        w.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_tol), f"row differs:\n spark {a}\n sql   {b}"
    return len(g)
