"""Compare a Spark result with plain SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "payloads", "raw_hourly", "staged_hourly", "load_runs", "replies"]


def scale_dir(data_root: str, scale: str) -> str:
    """The folder of one scale under the test data root; skip if absent."""
    import pytest
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables under the test data folder")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)      # finer than the tolerance, so that rounding cannot exceed it
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False,
                   rel: float = 1e-9) -> int:
    """Assert that ``df`` equals ``sql`` as a bag (or list) of rows.

    Doubles compare within ``rel`` relative tolerance.  Returns the row count.
    """
    got_pdf = df.toPandas()
    con = duck(data_dir)
    exp_pdf = con.execute(sql).fetchdf()
    assert list(got_pdf.columns) == list(exp_pdf.columns), (list(got_pdf.columns),
                                                             list(exp_pdf.columns))
    got = rows_of(got_pdf.astype(object).where(got_pdf.notna(), None).itertuples(index=False))
    exp = rows_of(exp_pdf.astype(object).where(exp_pdf.notna(), None).itertuples(index=False))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
