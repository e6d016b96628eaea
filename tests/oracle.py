"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sales_daily", "stock_balance", "item_catalog", "catalog_feed", "forecast_requests", "documents", "embeddings", "pages"]


def duck_frame(sql: str, root: str, **derived: pd.DataFrame) -> pd.DataFrame:
    """Result of ``sql`` over the tables in ``root`` and the ``derived`` ones."""
    con = duckdb.connect()
    for name, frame in derived.items():
        con.register(name, frame)
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    """A sortable, comparable key: (0,) null, (1, number), (2, text), (3, bool)."""
    if v is None or v is pd.NaT or v is pd.NA:
        return (0, 0)
    if isinstance(v, (bool, np.bool_)):
        return (3, int(bool(v)))
    if isinstance(v, (np.integer,)):
        v = int(v)
    if isinstance(v, (np.floating,)):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, 0)
        if v.is_integer() and abs(v) < 1e15:
            return (1, int(v))
        return (1, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        v = v.date()
    if hasattr(v, "isoformat"):
        return (2, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (2, v.hex())
    return (2, str(v))


def _rows(pdf: pd.DataFrame):
    out = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = _rows(actual), _rows(expected)
    for ra, re_ in zip(a_rows, e_rows):
        for col, (x, y) in zip(actual.columns, zip(ra, re_)):
            if x[0] == 0 or y[0] == 0:
                assert x == y, (col, ra, re_)
            elif x[0] == 1 and y[0] == 1:
                assert math.isclose(float(x[1]), float(y[1]), rel_tol=rel, abs_tol=1e-9), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)
