"""Comparison helpers: a Spark result against pandas or plain SQL in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_feed", "ticks", "raw_history", "result_files", "result_lines", "instruments",
          "trading_sessions", "watchlist", "events"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return _naive(con.execute(sql).df())


def _naive(df: pd.DataFrame) -> pd.DataFrame:
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    return v


def _close(a, b, tol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except TypeError:
            return False
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str],
                tol: float = 1e-9) -> None:
    """Same rows and values, matched on ``key``; floats within ``tol``."""
    actual, expected = _naive(actual.copy()), _naive(expected.copy())
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = list(key)
    if key:
        actual = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for c in actual.columns:
        for i, (a, b) in enumerate(zip(actual[c].tolist(), expected[c].tolist())):
            if not _close(a, b, tol):
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
