"""Per-ticker technical indicators as window transforms.

Every indicator registers its expressions in a ``Layers`` builder; the
``add_*`` functions apply a single indicator to a DataFrame of distinct bars
(``Ticker``, ``Date`` and the price columns, NaN already read as null), and
``window_indicators`` registers them all at once. All windows share one
partitioning (Ticker) and one order (Date), so the whole set runs after a
single shuffle and sort; Catalyst drops windows whose columns are not selected.

A windowed value is null unless all of its n inputs are present.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.windows import Layers, carried, prev, ratio_change, rolling, safe_ratio, since_start
from candela.schemas import PLACEHOLDER_COLUMNS

ANNUALISATION_DAYS = 252


# Windows up to this length are computed from one frame scan; longer ones are put together from blocks.
SHORT_WINDOW = 20


def _mean(L: Layers, name: str, source, n: int, after: int = -1, temp: bool = False) -> int:
    if n <= SHORT_WINDOW:
        return L.sliding_mean(name, source, n, after + 1, temp)
    return L.rolling_mean(name, source, n, after, temp)


def moving_averages(L: Layers, spans=(20, 50, 200)) -> None:
    """MA<n>: mean Close over n bars (exact for a flat window)."""
    for n in spans:
        _mean(L, f"MA{n}", "Close", n)


def bollinger_bands(L: Layers, n: int = 20, width: float = 2.0) -> None:
    """Bands at ``width`` sample standard deviations around the n-bar mean, with width and %B."""
    at = _mean(L, "BB_Middle", "Close", n)
    L.put(0, "_bb_sd", rolling(F.stddev_samp, "Close", n, L.window), temp=True)
    middle = F.col("BB_Middle")
    upper = middle + F.lit(width) * F.col("_bb_sd")
    lower = middle - F.lit(width) * F.col("_bb_sd")
    band = upper - lower
    L.put(at + 1, "BB_Upper", upper)
    L.put(at + 1, "BB_Lower", lower)
    L.put(at + 1, "BB_Width", safe_ratio(band, middle))
    L.put(at + 1, "BB_PctB", safe_ratio(F.col("Close") - lower, band))


def _midpoint(L: Layers, n: int):
    return (rolling(F.max, "High", n, L.window) + rolling(F.min, "Low", n, L.window)) / F.lit(2.0)


def ichimoku(L: Layers, fast: int = 9, base: int = 26, slow: int = 52, shift: int = 26) -> None:
    """Conversion (fast), base, the two leading spans from ``shift`` bars earlier, and the close ``shift`` bars later."""
    L.put(0, "Ichimoku_Tenkan", _midpoint(L, fast))
    L.put(0, "Ichimoku_Kijun", _midpoint(L, base))
    L.put(0, "_ichi_slow", _midpoint(L, slow), temp=True)
    L.put(0, "Ichimoku_Chikou", F.lead("Close", shift).over(L.window))
    L.put(1, "Ichimoku_SenkouA", prev((F.col("Ichimoku_Tenkan") + F.col("Ichimoku_Kijun")) / F.lit(2.0), shift, L.window))
    L.put(1, "Ichimoku_SenkouB", prev("_ichi_slow", shift, L.window))


def rsi(L: Layers, n: int = 14) -> None:
    """RSI from simple n-bar means of gains and losses; null when the mean loss is 0."""
    L.put(0, "_rsi_d", F.col("Close") - prev("Close", 1, L.window), temp=True)
    d = F.col("_rsi_d")
    a = _mean(L, "_rsi_g", F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))), n, after=0, temp=True)
    b = _mean(L, "_rsi_l", F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))), n, after=0, temp=True)
    rs = safe_ratio(F.col("_rsi_g"), F.col("_rsi_l"))
    L.put(max(a, b) + 1, f"RSI{n}", F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs))


def stochastic(L: Layers, n: int = 14, smooth: int = 3) -> None:
    """%K on a 0-1 scale over n bars (null for a zero range) and %D, its ``smooth``-bar mean."""
    low = rolling(F.min, "Low", n, L.window)
    high = rolling(F.max, "High", n, L.window)
    L.put(0, "Stoch_K", safe_ratio(F.col("Close") - low, high - low))
    _mean(L, "Stoch_D", "Stoch_K", smooth, after=0)


def _carried_close(L: Layers) -> str:
    return L.put(0, "_close_f", carried("Close", L.window), temp=True)


def period_returns(L: Layers, periods=(1, 5, 20)) -> None:
    """Ret<k>D: k-bar simple returns of the forward-filled close; ROC_20 equals Ret20D."""
    f = F.col(_carried_close(L))
    for k in periods:
        L.put(1, f"Ret{k}D", ratio_change(f, prev(f, k, L.window)))
    if 20 in periods:
        L.put(1, "ROC_20", ratio_change(f, prev(f, 20, L.window)))


def historical_volatility(L: Layers, n: int = 20) -> None:
    """HV<n>: sample standard deviation of n one-bar returns, annualised by sqrt(252)."""
    f = F.col(_carried_close(L))
    L.put(1, "_hv_ret", ratio_change(f, prev(f, 1, L.window)), temp=True)
    L.put(2, f"HV{n}", rolling(F.stddev_samp, "_hv_ret", n, L.window) * F.lit(math.sqrt(ANNUALISATION_DAYS)))


def vwap(L: Layers) -> None:
    """Volume-weighted typical price since the first bar; never resets.

    A bar with Volume but no price still adds to the divisor; the value is null
    on a bar without a typical price or while the volume sum is 0.
    """
    pv = (F.col("High") + F.col("Low") + F.col("Close")) / F.lit(3.0) * F.col("Volume")
    run = since_start(L.window)
    L.put(0, "VWAP", F.when(pv.isNotNull(), safe_ratio(F.sum(pv).over(run), F.sum("Volume").over(run))))


def opening_gap(L: Layers) -> None:
    """Gap_Pct: (Open - previous Close) / previous Close, with no forward fill."""
    p = prev("Close", 1, L.window)
    L.put(0, "Gap_Pct", safe_ratio(F.col("Open") - p, p))


def volume_ratio(L: Layers, n: int = 20) -> None:
    """AvgVol<n>: n-bar mean volume including the bar; VolumeRatio<n>: volume over that mean."""
    at = _mean(L, f"AvgVol{n}", "Volume", n)
    L.put(at + 1, f"VolumeRatio{n}", safe_ratio(F.col("Volume"), F.col(f"AvgVol{n}")))


def average_range(L: Layers, n: int = 14) -> int:
    """ATR<n>: mean of High - Low over n bars (not the true range). Returns its layer."""
    return _mean(L, f"ATR{n}", F.col("High") - F.col("Low"), n)


def placeholders(L: Layers) -> None:
    """Template columns that no formula fills: always null."""
    for c in PLACEHOLDER_COLUMNS:
        L.put(0, c, F.lit(None).cast("double"))


ALL_WINDOW_INDICATORS = (
    moving_averages, bollinger_bands, ichimoku, rsi, stochastic, period_returns, historical_volatility,
    vwap, opening_gap, volume_ratio, average_range, placeholders,
)


def window_indicators(L: Layers) -> None:
    """Register every indicator except the exponential ones."""
    for indicator in ALL_WINDOW_INDICATORS:
        indicator(L)


def _apply(df: DataFrame, *indicators, **kwargs) -> DataFrame:
    L = Layers()
    for indicator in indicators:
        indicator(L, **kwargs)
    return L.apply(df)


def add_moving_averages(df: DataFrame, spans=(20, 50, 200)) -> DataFrame:
    return _apply(df, moving_averages, spans=spans)


def add_bollinger_bands(df: DataFrame) -> DataFrame:
    return _apply(df, bollinger_bands)


def add_ichimoku(df: DataFrame) -> DataFrame:
    return _apply(df, ichimoku)


def add_rsi(df: DataFrame) -> DataFrame:
    return _apply(df, rsi)


def add_stochastic(df: DataFrame) -> DataFrame:
    return _apply(df, stochastic)


def add_period_returns(df: DataFrame, periods=(1, 5, 20)) -> DataFrame:
    return _apply(df, period_returns, periods=periods)


def add_historical_volatility(df: DataFrame) -> DataFrame:
    return _apply(df, historical_volatility)


def add_vwap(df: DataFrame) -> DataFrame:
    return _apply(df, vwap)


def add_opening_gap(df: DataFrame) -> DataFrame:
    return _apply(df, opening_gap)


def add_volume_ratio(df: DataFrame) -> DataFrame:
    return _apply(df, volume_ratio)


def add_average_range(df: DataFrame) -> DataFrame:
    return _apply(df, average_range)
