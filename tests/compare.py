"""Helpers for comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import pandas as pd

TABLES = ["universe", "sector_map", "prices", "vendor_bars", "index_quotes", "index_levels", "screener"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _plain(v):
    """Dates as dates, whichever engine produced them; every missing marker as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() and v.tzinfo is None else v.to_pydatetime()
    if isinstance(v, _dt.datetime) and v.time() == _dt.time(0) and v.tzinfo is None:
        return v
    return v


def _cell_equal(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, _dt.datetime) and isinstance(b, _dt.date) and not isinstance(b, _dt.datetime):
        a = a.date() if a.time() == _dt.time(0) else a
    if isinstance(b, _dt.datetime) and isinstance(a, _dt.date) and not isinstance(a, _dt.datetime):
        b = b.date() if b.time() == _dt.time(0) else b
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        return list(a) == list(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def sort_key_frame(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    return df.sort_values(key, kind="stable", na_position="first").reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    """Same columns, same rows (matched by ``key``), values equal within 1e-9."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sort_key_frame(_normalise(actual), key).astype(object)
    e = sort_key_frame(_normalise(expected), key).astype(object)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _cell_equal(a.at[i, c], e.at[i, c]):
                bad.append((i, c, a.at[i, c], e.at[i, c], [a.at[i, k] for k in key]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad
