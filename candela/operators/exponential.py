"""Exponential averages: EMA20/50/200 and MACD.

Spark SQL has no recursive window function, so these recurrences run in one
grouped pandas stage per ticker (Arrow batches, vectorised inside the group).
A group is one ticker's distinct daily bars, so its size is bounded by the
number of trading days in the history (about 250 a year), not by the data size.

Unadjusted EMA (span n, a = 2/(n+1)): seeded with the first non-null close; on a
null close the value repeats; after k null closes the next close x gives
(w*y + a*x)/(w + a) with w = (1-a)^(k+1).

Adjusted mean (MACD): sum(w_i * x_(t-i)) / sum(w_i) over non-null x, w_i = (1-a)^i,
with null bars keeping their place.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Task functions of this module travel by value, so executors need pandas and
# pyarrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMA_SPANS = (20, 50, 200)
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9

EMA_COLUMNS = [f"EMA{n}" for n in EMA_SPANS]
MACD_COLUMNS = ["MACD_Line", "MACD_Signal", "MACD_Hist"]
CROSS_COLUMNS = ["MACD_BullCross", "MACD_BearCross"]


def unadjusted_ema(close: pd.Series, span: int) -> pd.Series:
    return close.ewm(span=span, adjust=False, ignore_na=False).mean()


def adjusted_ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=True, ignore_na=False).mean()


def macd_crosses(line: pd.Series, signal: pd.Series) -> tuple[pd.Series, pd.Series]:
    """Bull: sign(line - signal) turns > 0 from <= 0 on the previous bar; bear: < 0 from >= 0.

    A missing sign on either bar gives 0, so the first bar never crosses.
    """
    s = line - signal
    sign = s.where(s.isna(), s.gt(0).astype("float64") - s.lt(0).astype("float64"))
    before = sign.shift(1)
    bull = (before.le(0) & sign.gt(0)).astype("int32")
    bear = (before.ge(0) & sign.lt(0)).astype("int32")
    return bull, bear


def _exponential_frame(pdf: pd.DataFrame, ema: bool, macd: bool, crosses: bool = False) -> pd.DataFrame:
    pdf = pdf.sort_values("Date", kind="stable").reset_index(drop=True)
    close = pdf["Close"].astype("float64")
    if ema:
        for n in EMA_SPANS:
            pdf[f"EMA{n}"] = unadjusted_ema(close, n)
    if macd:
        line = adjusted_ema(close, MACD_FAST) - adjusted_ema(close, MACD_SLOW)
        signal = adjusted_ema(line, MACD_SIGNAL)
        pdf["MACD_Line"] = line
        pdf["MACD_Signal"] = signal
        pdf["MACD_Hist"] = line - signal
        if crosses:
            pdf["MACD_BullCross"], pdf["MACD_BearCross"] = macd_crosses(line, signal)
    return pdf


def add_exponential_averages(df: DataFrame, ema: bool = True, macd: bool = True, crosses: bool = False) -> DataFrame:
    """Add EMA20/50/200 (unadjusted), MACD line, signal and histogram (adjusted) and the cross flags.

    The stage needs rows clustered by Ticker; placed after the Ticker windows it
    reuses their partitioning and order, so it adds no shuffle. Its output
    columns are new to the optimizer, so any window after it would shuffle
    again: the cross flags, which look one bar back, are computed here.
    """
    new = [T.StructField(c, T.DoubleType()) for c in (EMA_COLUMNS if ema else []) + (MACD_COLUMNS if macd else [])]
    if macd and crosses:
        new += [T.StructField(c, T.IntegerType()) for c in CROSS_COLUMNS]
    schema = T.StructType(list(df.schema.fields) + new)

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        return _exponential_frame(pdf, ema, macd, crosses)[schema.fieldNames()]

    return df.groupBy("Ticker").applyInPandas(per_ticker, schema=schema)
