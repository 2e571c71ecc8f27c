"""Helpers for tests: load landed tables into DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED = ["fetch_requests", "api_responses", "harvest_sheet_rows", "weather_readings"]


def data_dir(name: str) -> str:
    """A scale folder (``sf0.001``...) or ``odd`` under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def duck_rows(con, sql: str) -> pd.DataFrame:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return pd.DataFrame(res.fetchall(), columns=cols, dtype=object)


def diff(actual: pd.DataFrame, expected: pd.DataFrame) -> str | None:
    """None when both hold the same rows (any order); else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    if a == e:
        return None
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra, missing = list((ca - ce).elements()), list((ce - ca).elements())
    return (f"{len(a)} vs {len(e)} rows; {len(extra)} unexpected, {len(missing)} missing; "
            f"e.g. unexpected {extra[:2]} missing {missing[:2]}")
