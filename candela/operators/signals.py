"""Signal flags, the radar score and the BUY / WATCH / AVOID decision.

Flags are integers: 1 when the condition holds, 0 when it fails or an operand is
missing. Flags that look back (previous bar, 20-bar mean) use the per-ticker
window, so they never reach across tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.windows import Layers, flag

# RSI levels of the bullish and bearish ranges.
RSI_BULL_MIN, RSI_BEAR_MAX = 48.0, 45.0
# Average-range breakout: ATR14 at least this multiple of its 20-bar mean.
ATR_BREAKOUT_MULTIPLE = 1.5
# Volume expansion: VolumeRatio20 at least this much.
VOLUME_EXPANSION_MIN = 1.2

# Radar score weights, and the decision labels with their traffic lights.
SCORE_WEIGHTS = {
    "Tech_Confirm": 20,
    "MACD_AboveZero": 15,
    "GoldenCross_ShortOverLong": 15,
    "RSI_BullRange": 10,
    "Vol_Expansion_Flag": 10,
    "_sector_up": 10,
    "Radar_Pass": 20,
}
SIGNAL_LIGHTS = {"BUY": "\U0001F7E2", "WATCH": "\U0001F7E1", "AVOID": "\U0001F534"}


def price_states() -> dict:
    """States, not crossing events: MA50 vs MA200, Close vs the bands."""
    return {
        "GoldenCross_ShortOverLong": flag(F.col("MA50") > F.col("MA200")),
        "DeathCross_ShortUnderLong": flag(F.col("MA50") < F.col("MA200")),
        "BB_Breakout_Upper": flag(F.col("Close") > F.col("BB_Upper")),
        "BB_Breakdown_Lower": flag(F.col("Close") < F.col("BB_Lower")),
    }


def macd_state() -> dict:
    return {"MACD_AboveZero": flag(F.col("MACD_Line") > 0)}


def add_trend_states(df: DataFrame) -> DataFrame:
    return df.withColumns(price_states() | macd_state())


def rsi_ranges() -> dict:
    """RSI at or above 48 is bullish, at or below 45 bearish; the divergence flag is always 0."""
    return {
        "RSI_BullRange": flag(F.col("RSI14") >= RSI_BULL_MIN),
        "RSI_BearRange": flag(F.col("RSI14") <= RSI_BEAR_MAX),
        "RSI_Divergence_Flag": F.lit(0),
    }


def add_rsi_ranges(df: DataFrame) -> DataFrame:
    return df.withColumns(rsi_ranges())


def atr_mean(L: Layers, after: int, n: int = 20) -> None:
    """_atr_m: the n-bar mean of ATR14 (produced in layer ``after``), null unless all n are present."""
    if n <= 20:
        L.sliding_mean("_atr_m", "ATR14", n, after + 1)
    else:
        L.rolling_mean("_atr_m", "ATR14", n, after=after)


def add_atr_mean(df: DataFrame, n: int = 20) -> DataFrame:
    L = Layers()
    atr_mean(L, -1, n)
    return L.apply(df)


def add_atr_breakout(df: DataFrame, n: int = 20) -> DataFrame:
    """ATR14 at least 1.5 times its own n-bar mean (so 0 >= 0 counts); first possible at bar 33."""
    out = df if "_atr_m" in df.columns else add_atr_mean(df, n)
    return out.withColumn(
        "ATR_Breakout_Flag", flag(F.col("ATR14") >= F.lit(ATR_BREAKOUT_MULTIPLE) * F.col("_atr_m"))
    ).drop("_atr_m")


def volume_expansion() -> dict:
    return {"Vol_Expansion_Flag": flag(F.col("VolumeRatio20") >= VOLUME_EXPANSION_MIN)}


def add_volume_expansion(df: DataFrame) -> DataFrame:
    return df.withColumns(volume_expansion())


def tech_confirm() -> dict:
    """Price above both averages, RSI bullish and volume expanding."""
    return {
        "Tech_Confirm": flag(
            (F.col("Close") > F.col("MA200"))
            & (F.col("Close") > F.col("MA50"))
            & (F.col("RSI14") >= RSI_BULL_MIN)
            & (F.col("VolumeRatio20") >= VOLUME_EXPANSION_MIN)
        )
    }


def add_tech_confirm(df: DataFrame) -> DataFrame:
    return df.withColumns(tech_confirm())


def add_radar_pass(df: DataFrame) -> DataFrame:
    """Radar_Pass: beating the sector or the index; a missing return counts as 0."""
    sector_up = F.coalesce(F.col("RelToSector20D"), F.lit(0.0)) > 0
    bench_up = F.coalesce(F.col("RelToBenchmark20D"), F.lit(0.0)) > 0
    return df.withColumns({"Radar_Pass": flag(sector_up | bench_up), "_sector_up": flag(sector_up)})


def add_radar_score(df: DataFrame) -> DataFrame:
    """Radar_Score: the weighted flags, 0-100."""
    score = sum((F.lit(w) * F.col(c) for c, w in SCORE_WEIGHTS.items()), F.lit(0))
    return df.withColumn("Radar_Score", F.least(F.greatest(score, F.lit(0)), F.lit(100)).cast("int")).drop("_sector_up")


def add_radar(df: DataFrame) -> DataFrame:
    return add_radar_score(add_radar_pass(df))


def add_decision(df: DataFrame) -> DataFrame:
    """BUY when radar and technicals both pass, WATCH on radar alone, else AVOID."""
    decision = (
        F.when((F.col("Radar_Pass") == 1) & (F.col("Tech_Confirm") == 1), F.lit("BUY"))
        .when(F.col("Radar_Pass") == 1, F.lit("WATCH"))
        .otherwise(F.lit("AVOID"))
    )
    light = F.create_map(*[F.lit(x) for kv in SIGNAL_LIGHTS.items() for x in kv])[F.col("Buy_Signal")]
    return df.withColumn("Buy_Signal", decision).withColumn("Signal_Light", light)


def add_price_signals(df: DataFrame) -> DataFrame:
    """The signals that need no exponential average: all flags but the MACD ones, Radar_Pass and the decision.

    Expects the ATR mean (``add_atr_mean``). The independent flags are one projection.
    """
    atr = {"ATR_Breakout_Flag": flag(F.col("ATR14") >= F.lit(ATR_BREAKOUT_MULTIPLE) * F.col("_atr_m"))}
    flags = {**price_states(), **rsi_ranges(), **atr, **volume_expansion(), **tech_confirm()}
    return add_decision(add_radar_pass(df.withColumns(flags).drop("_atr_m")))
