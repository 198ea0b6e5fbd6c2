"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("saaf", "dmop", "ftl", "evtf", "ltdata", "power")


def duck(data_dir: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (datetime.date, np.datetime64)):
        return pd.Timestamp(v).value
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, key=None):
    """Spark DataFrame rows equal the expected rows (order-free, float tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    key_idx = [cols.index(k) for k in key] if key else None
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key_idx is not None:
        sk = lambda r: tuple(_key(tuple(r[i] for i in key_idx)))
    else:
        sk = _key
    g.sort(key=sk)
    e.sort(key=sk)
    for i, (a, b) in enumerate(zip(g, e)):
        for j, (x, y) in enumerate(zip(a, b)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {cols[j]}: {x} != {y}\n{a}\n{b}"
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, f"row {i} col {cols[j]}: {x} != {y}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {cols[j]}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {cols[j]}: {x!r} != {y!r}\n{a}\n{b}"
