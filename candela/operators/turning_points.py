"""Highs and lows of a share's close, and where the RSI disagrees with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.windows import series_window


def rsi_divergence(bars: DataFrame, span: int = 5) -> DataFrame:
    """Turning points at which price and RSI diverge from the turning point of the same kind before.

    ``bars`` has Ticker, Date, Close and RSI14. A low lies below the closes of the ``span`` bars on both sides, a high
    above them; without all of these closes a bar is neither. A lower low with a higher RSI is 'bullish', a higher high
    with a lower RSI 'bearish'. ``confirmed_date`` is the day on which the turning point is first known.
    """
    w = series_window()
    before, after = w.rowsBetween(-span, -1), w.rowsBetween(1, span)
    close = F.col("Close")
    whole = (F.count(close).over(before) == span) & (F.count(close).over(after) == span)
    low = whole & (close < F.min(close).over(before)) & (close < F.min(close).over(after))
    high = whole & (close > F.max(close).over(before)) & (close > F.max(close).over(after))
    kind = F.when(low, "bullish").when(high, "bearish")
    marked = bars.select("Ticker", "Date", "Close", "RSI14", kind.alias("kind"), F.lead("Date", span).over(w).alias("confirmed_date"))

    turns = marked.where("kind is not null")
    same_kind = Window.partitionBy("Ticker", "kind").orderBy("Date")
    earlier = F.lag(F.struct("Date", "Close", "RSI14")).over(same_kind)
    lower_low = (F.col("kind") == "bullish") & (close < F.col("_earlier.Close")) & (F.col("RSI14") > F.col("_earlier.RSI14"))
    higher_high = (F.col("kind") == "bearish") & (close > F.col("_earlier.Close")) & (F.col("RSI14") < F.col("_earlier.RSI14"))
    return turns.withColumn("_earlier", earlier).where(lower_low | higher_high).select(
        "Ticker", "Date", "kind", F.col("_earlier.Date").alias("previous_date"), "confirmed_date", "Close", "RSI14"
    )
