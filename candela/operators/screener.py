"""Screener grades, display values, reason lists and comparison datasets.

All functions take the scanned screener (``screener_scan``: numbers already
read, missing ones as 0) and work on every row. Every threshold is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.text import fixed2, shortest_decimal, split_reason_list

# RSI bands: above 70 overbought (consider selling), below 30 oversold (consider buying).
RSI_OVERBOUGHT, RSI_OVERSOLD = 70.0, 30.0
RSI_LABELS = {"overbought": ("超买", "考虑卖出"), "oversold": ("超卖", "考虑买入"), "neutral": ("中性", "观望")}
# P/E above 25 overvalued, below 15 undervalued, else fair.
PE_HIGH, PE_LOW = 25.0, 15.0
PE_LABELS = ("高估", "低估", "合理")
# P/B above 3 high, below 1.5 low, else normal.
PB_HIGH, PB_LOW = 3.0, 1.5
PB_LABELS = ("偏高", "偏低", "正常")
# ROE in percent: above 15 excellent, above 10 good, else average.
ROE_EXCELLENT, ROE_GOOD = 15.0, 10.0
ROE_LABELS = ("优秀", "良好", "一般")
# Maximum drawdown in percent: below -50 deep, below -30 moderate, else mild.
DRAWDOWN_DEEP, DRAWDOWN_MODERATE = -50.0, -30.0
DRAWDOWN_LABELS = ("深度回撤", "中度回撤", "轻微回撤")
SHORT_NAME_LENGTH = 4


def _rsi_signal(rsi):
    over, under, neutral = RSI_LABELS["overbought"], RSI_LABELS["oversold"], RSI_LABELS["neutral"]
    signal = F.when(rsi > RSI_OVERBOUGHT, over[0]).when(rsi < RSI_OVERSOLD, under[0]).otherwise(neutral[0])
    advice = F.when(rsi > RSI_OVERBOUGHT, over[1]).when(rsi < RSI_OVERSOLD, under[1]).otherwise(neutral[1])
    return signal, advice


def _band(x, high, low, labels):
    return F.when(x > high, labels[0]).when(x < low, labels[1]).otherwise(labels[2])


def _roe_pct():
    return F.col("roe") * F.lit(100.0)


def _drawdown_pct():
    return F.col("max_drawdown") * F.lit(100.0)


def _roe_signal(r):
    return F.when(r > ROE_EXCELLENT, ROE_LABELS[0]).when(r > ROE_GOOD, ROE_LABELS[1]).otherwise(ROE_LABELS[2])


def _drawdown_signal(m):
    return (
        F.when(m < DRAWDOWN_DEEP, DRAWDOWN_LABELS[0])
        .when(m < DRAWDOWN_MODERATE, DRAWDOWN_LABELS[1])
        .otherwise(DRAWDOWN_LABELS[2])
    )


def rsi_band(scan: DataFrame) -> DataFrame:
    """RSI grade and advice; a missing RSI reads as 0 and so as oversold."""
    signal, advice = _rsi_signal(F.col("rsi"))
    return scan.select("line_no", "symbol", "rsi", signal.alias("rsi_signal"), advice.alias("rsi_advice"))


def valuation_bands(scan: DataFrame) -> DataFrame:
    """P/E and P/B grades; a missing or negative P/E reads as undervalued."""
    return scan.select(
        "line_no", "symbol", "pe_ratio", "pb_ratio",
        _band(F.col("pe_ratio"), PE_HIGH, PE_LOW, PE_LABELS).alias("pe_signal"),
        _band(F.col("pb_ratio"), PB_HIGH, PB_LOW, PB_LABELS).alias("pb_signal"),
    )


def quality_bands(scan: DataFrame) -> DataFrame:
    """Return-on-equity and drawdown grades on the percent values (fraction times 100)."""
    return scan.select(
        "line_no", "symbol",
        _roe_pct().alias("roe_pct"),
        _drawdown_pct().alias("drawdown_pct"),
        _roe_signal(_roe_pct()).alias("roe_signal"),
        _drawdown_signal(_drawdown_pct()).alias("drawdown_signal"),
    )


def display_values(scan: DataFrame) -> DataFrame:
    """The text the screener shows: two-decimal numbers, yuan price, percents and score fractions."""
    return scan.select(
        "line_no", "symbol",
        F.concat(F.lit("¥"), fixed2(F.col("current_price"))).alias("price_text"),
        fixed2(F.col("rsi")).alias("rsi_text"),
        fixed2(F.col("pe_ratio")).alias("pe_text"),
        fixed2(F.col("pb_ratio")).alias("pb_text"),
        F.concat(fixed2(_roe_pct()), F.lit("%")).alias("roe_text"),
        F.concat(fixed2(_drawdown_pct()), F.lit("%")).alias("drawdown_text"),
        F.concat(shortest_decimal(F.col("technical_score")), F.lit("/10")).alias("technical_text"),
        F.concat(shortest_decimal(F.col("fundamental_score")), F.lit("/10")).alias("fundamental_text"),
        F.concat(shortest_decimal(F.col("total_score")), F.lit("/20")).alias("total_text"),
    )


def reason_items(scan: DataFrame) -> DataFrame:
    """One row per technical or fundamental reason, with its 0-based place in the list."""
    kinds = F.array(
        F.struct(F.lit("technical").alias("kind"), split_reason_list(F.col("technical_reasons")).alias("items")),
        F.struct(F.lit("fundamental").alias("kind"), split_reason_list(F.col("fundamental_reasons")).alias("items")),
    )
    by_kind = scan.select("line_no", "symbol", F.explode(kinds).alias("k"))
    return by_kind.select(
        "line_no", F.col("k.kind").alias("kind"), F.posexplode("k.items").alias("pos", "item"), "symbol"
    ).select("line_no", "kind", F.col("pos").cast("int").alias("pos"), "symbol", "item")


def short_name(name) -> F.Column:
    """The name cut to its first four UTF-16 code units when longer (four characters for CJK names).

    Cut on the UTF-16 encoding, as the screener's strings count, so a name with
    characters outside the Basic Multilingual Plane is cut at the same place; the
    half of such a character that remains is shown as the replacement character.
    """
    units = F.encode(name, "UTF-16BE")
    last = F.hex(F.substring(units, 2 * SHORT_NAME_LENGTH - 1, 1))
    whole = F.decode(F.substring(units, 1, 2 * SHORT_NAME_LENGTH), "UTF-16BE")
    before_last = F.decode(F.substring(units, 1, 2 * SHORT_NAME_LENGTH - 2), "UTF-16BE")
    return F.when(last.between("D8", "DB"), F.concat(before_last, F.lit("\N{REPLACEMENT CHARACTER}"))).otherwise(whole)


def score_comparison(scan: DataFrame) -> DataFrame:
    """Short name, price, RSI, P/E, P/B and the three scores of every row."""
    return scan.select(
        "line_no",
        short_name(F.col("name")).alias("short_name"),
        F.col("current_price").alias("price"),
        "rsi",
        F.col("pe_ratio").alias("pe"),
        F.col("pb_ratio").alias("pb"),
        "technical_score", "fundamental_score", "total_score",
    )


def rsi_comparison(scan: DataFrame) -> DataFrame:
    """Short name and RSI of every row, with the constant overbought and oversold lines."""
    return scan.select(
        "line_no",
        short_name(F.col("name")).alias("short_name"),
        "rsi",
        F.lit(RSI_OVERBOUGHT).alias("overbought_line"),
        F.lit(RSI_OVERSOLD).alias("oversold_line"),
    )


def stock_lookup(scan: DataFrame, symbol: str | None = None) -> DataFrame:
    """The first row (smallest line_no) with that symbol, or the first row when none is given."""
    rows = scan if symbol is None else scan.where(F.col("symbol") == F.lit(symbol))
    return rows.orderBy("line_no").limit(1)


def screener_report(scan: DataFrame) -> DataFrame:
    """Every grade of a row, with its reason lists as arrays."""
    rsi_signal, rsi_advice = _rsi_signal(F.col("rsi"))
    return scan.select(
        "line_no", "symbol", "name",
        rsi_signal.alias("rsi_signal"),
        rsi_advice.alias("rsi_advice"),
        _band(F.col("pe_ratio"), PE_HIGH, PE_LOW, PE_LABELS).alias("pe_signal"),
        _band(F.col("pb_ratio"), PB_HIGH, PB_LOW, PB_LABELS).alias("pb_signal"),
        _roe_signal(_roe_pct()).alias("roe_signal"),
        _drawdown_signal(_drawdown_pct()).alias("drawdown_signal"),
        split_reason_list(F.col("technical_reasons")).alias("technical"),
        split_reason_list(F.col("fundamental_reasons")).alias("fundamental"),
    )


def refreshed(scan: DataFrame, bars: DataFrame, drawdowns: DataFrame) -> DataFrame:
    """The scanned screener with price, RSI and drawdown of the stored bars, and the valuation ratios moved with the price.

    ``bars`` has Ticker, Date, Close and RSI14; the latest one with a positive Close counts, and ``price_date`` is its
    date. A symbol without one keeps its numbers, and an RSI that the bars don't give stays. ``drawdowns`` has Ticker
    and max_drawdown.
    """
    latest = bars.where("Close > 0").groupBy("Ticker").agg(F.max_by(F.struct("Date", "Close", "RSI14"), "Date").alias("_bar"))
    latest = latest.join(drawdowns.select("Ticker", F.col("max_drawdown").alias("_fall")), "Ticker", "left").withColumnRenamed("Ticker", "symbol")
    price = F.col("_bar.Close")
    moved = F.when((F.col("current_price") > 0) & price.isNotNull(), price / F.col("current_price")).otherwise(1.0)
    new = {
        "current_price": F.coalesce(price, "current_price"),
        "rsi": F.coalesce("_bar.RSI14", "rsi"),
        "pe_ratio": F.col("pe_ratio") * moved,
        "pb_ratio": F.col("pb_ratio") * moved,
        "max_drawdown": F.coalesce("_fall", "max_drawdown"),
        "price_date": F.col("_bar.Date"),
    }
    return scan.join(latest, "symbol", "left").withColumns(new).select(*scan.columns, "price_date")
