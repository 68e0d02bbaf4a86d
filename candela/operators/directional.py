"""Directional movement: the two directional indicators and the average directional index.

Each smoothed value depends on the one before it, which no window frame expresses, so a ticker's bars are smoothed in
one grouped stage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def smoothed(values: np.ndarray, n: int) -> np.ndarray:
    """The mean of the first n values, then each further value with weight 1/n against the result so far."""
    if len(values) < n:
        return np.empty(0)
    return pd.Series(np.r_[values[:n].mean(), values[n:]]).ewm(alpha=1 / n, adjust=False).mean().to_numpy()


def ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """100 * part / whole, 0 where the whole is 0."""
    return 100 * np.divide(part, whole, out=np.zeros_like(part), where=whole != 0)


def directional_movement(bars: DataFrame, n: int = 14) -> DataFrame:
    """DI_Plus, DI_Minus and ADX: how much of the true range goes up or down, and how one-sided that is.

    Bars without High, Low or Close have nulls and are passed over. The indicators start with the n-th movement, the
    index with the n-th indicator.
    """

    def per_ticker(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("Date", kind="stable")
        whole = frame[["High", "Low", "Close"]].notna().all(axis=1).to_numpy()
        high, low, close = frame.loc[whole, ["High", "Low", "Close"]].to_numpy(np.float64).T
        up, down = high[1:] - high[:-1], low[:-1] - low[1:]
        spread = np.maximum(high[1:] - low[1:], np.maximum(abs(high[1:] - close[:-1]), abs(low[1:] - close[:-1])))
        true_range = smoothed(spread, n)
        plus = ratio(smoothed(np.where(up > np.maximum(down, 0), up, 0.0), n), true_range)
        minus = ratio(smoothed(np.where(down > np.maximum(up, 0), down, 0.0), n), true_range)
        index = smoothed(ratio(abs(plus - minus), plus + minus), n)
        out = frame[["Ticker", "Date"]].copy()
        for name, values in (("DI_Plus", plus), ("DI_Minus", minus), ("ADX", index)):
            column = np.full(len(frame), np.nan)
            column[np.flatnonzero(whole)[int(whole.sum()) - len(values):]] = values
            out[name] = column
        return out

    schema = "Ticker string, Date date, DI_Plus double, DI_Minus double, ADX double"
    return bars.select("Ticker", "Date", "High", "Low", "Close").groupBy("Ticker").applyInPandas(per_ticker, schema)
