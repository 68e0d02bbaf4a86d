"""Volume flow: on-balance volume and the Chaikin money flow, over distinct bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.windows import rolling, series_window, since_start


def on_balance_volume(bars: DataFrame) -> DataFrame:
    """OBV: the running sum of Volume, added after a rise of Close and subtracted after a fall.

    A close is compared with the latest earlier one that is not null. A bar without Close, Volume or such an earlier
    close adds 0, so OBV is never null.
    """
    w = series_window()
    before = F.last("Close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    step = F.coalesce(F.signum(F.col("Close") - F.col("_before")) * F.col("Volume"), F.lit(0.0))
    moved = bars.select("Ticker", "Date", "Close", "Volume", before.alias("_before"))
    return moved.select("Ticker", "Date", F.sum(step).over(since_start(w)).alias("OBV"))


def chaikin_money_flow(bars: DataFrame, n: int = 20) -> DataFrame:
    """CMF_<n>: Volume weighted by where Close lies between Low (-1) and High (1), over n bars' Volume.

    A bar whose High equals its Low has no direction and counts with 0. The value is null unless all n bars are
    complete and some volume was traded.
    """
    high, low, close = F.col("High"), F.col("Low"), F.col("Close")
    place = F.when(high == low, F.lit(0.0)).otherwise(F.try_divide((close - low) - (high - close), high - low))
    flow = F.when(high.isNotNull() & low.isNotNull() & close.isNotNull(), F.col("Volume") * place)
    w = series_window()
    ratio = F.try_divide(rolling(F.sum, "_flow", n, w), rolling(F.sum, "Volume", n, w))
    return bars.select("Ticker", "Date", "Volume", flow.alias("_flow")).select("Ticker", "Date", ratio.alias(f"CMF_{n}"))
