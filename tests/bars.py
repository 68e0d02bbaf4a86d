"""Builders of small bar panels for tests."""

from __future__ import annotations

import datetime as dt

from candela.schemas import BAR_SCHEMA

START = dt.date(2020, 1, 1)


def bar_rows(ticker, closes, high=None, low=None, volume=100.0, open_=None):
    rows = []
    for i, c in enumerate(closes):
        h = high(i, c) if callable(high) else (c if high is None else high)
        lo = low(i, c) if callable(low) else (c if low is None else low)
        o = open_(i, c) if callable(open_) else (c if open_ is None else open_)
        v = volume(i, c) if callable(volume) else volume
        rows.append((ticker, START + dt.timedelta(days=i), o, h, lo, c, c, v, None if v is None or c is None else c * v))
    return rows


def panel(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_date(df, ticker, *cols):
    """Values of ``cols`` for one ticker, in date order."""
    out = df.where(df.Ticker == ticker).orderBy("Date").select(*cols).collect()
    return [tuple(r) if len(cols) > 1 else r[0] for r in out]
