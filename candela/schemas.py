"""Column names and declared schemas shared by the readers, transforms and exports."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical daily bar columns, in export order.
BAR_COLUMNS = ["Ticker", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume", "Turnover"]
BAR_NUMERIC_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume", "Turnover"]

BAR_SCHEMA = T.StructType(
    [T.StructField("Ticker", T.StringType()), T.StructField("Date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_NUMERIC_COLUMNS]
)

# Landed vendor quote files: every value is text except the landing time.
VENDOR_TEXT_COLUMNS = [
    "code", "trade_day", "open_px", "close_px", "high_px", "low_px", "volume_lots", "amount",
    "amplitude_pct", "change_pct", "change_amt", "turnover_rate_pct",
]
VENDOR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in VENDOR_TEXT_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

INDEX_QUOTE_TEXT_COLUMNS = ["code", "trade_day", "open_px", "close_px", "high_px", "low_px", "volume_lots", "amount"]
INDEX_QUOTE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INDEX_QUOTE_TEXT_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

INDEX_LEVEL_SCHEMA = T.StructType(
    [T.StructField("Symbol", T.StringType()), T.StructField("Date", T.DateType()), T.StructField("Close", T.DoubleType())]
)

UNIVERSE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("Ticker", T.StringType()),
     T.StructField("Name", T.StringType()), T.StructField("Sector", T.StringType())]
)
SECTOR_MAP_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("Ticker", T.StringType()),
     T.StructField("Sector", T.StringType())]
)

# Screener export: nine numeric fields arrive as text.
SCREENER_NUMBER_COLUMNS = [
    "current_price", "rsi", "pe_ratio", "pb_ratio", "roe", "max_drawdown",
    "technical_score", "fundamental_score", "total_score",
]
SCREENER_TEXT_COLUMNS = ["symbol", "name"] + SCREENER_NUMBER_COLUMNS + ["technical_reasons", "fundamental_reasons"]
SCREENER_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in SCREENER_TEXT_COLUMNS]
)

# Indicator columns (37), in the order of the daily template.
INDICATOR_COLUMNS = [
    "MA20", "MA50", "MA200", "EMA20", "EMA50", "EMA200", "BB_Middle", "BB_Upper", "BB_Lower", "BB_Width",
    "BB_PctB", "Ichimoku_Tenkan", "Ichimoku_Kijun", "Ichimoku_SenkouA", "Ichimoku_SenkouB", "Ichimoku_Chikou",
    "MACD_Line", "MACD_Signal", "MACD_Hist", "RSI14", "Stoch_K", "Stoch_D", "ROC_20", "ADX", "DI_Plus", "DI_Minus",
    "ATR14", "HV20", "Gap_Pct", "VWAP", "OBV", "CMF_20", "AvgVol20", "VolumeRatio20", "Ret1D", "Ret5D", "Ret20D",
]
# Template columns that no formula fills; they stay null.
PLACEHOLDER_COLUMNS = ["ADX", "DI_Plus", "DI_Minus", "OBV", "CMF_20"]

RELATIVE_COLUMNS = ["RelToSector20D", "RelToBenchmark20D"]

# Signal columns (17), in the order of the daily template.
SIGNAL_COLUMNS = [
    "GoldenCross_ShortOverLong", "DeathCross_ShortUnderLong", "BB_Breakout_Upper", "BB_Breakdown_Lower",
    "MACD_AboveZero", "MACD_BullCross", "MACD_BearCross", "RSI_BullRange", "RSI_BearRange", "RSI_Divergence_Flag",
    "ATR_Breakout_Flag", "Vol_Expansion_Flag", "Radar_Pass", "Tech_Confirm", "Buy_Signal", "Signal_Light", "Radar_Score",
]

# The 65-column daily export template.
DAILY_TEMPLATE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS + RELATIVE_COLUMNS + SIGNAL_COLUMNS

SNAPSHOT_COLUMNS = [
    "Ticker", "Close", "MA50", "MA200", "RSI14", "AvgVol20", "Volume", "VolumeRatio20", "RelToSector20D",
    "RelToBenchmark20D", "Radar_Pass", "Tech_Confirm", "Buy_Signal", "Signal_Light", "Radar_Score",
]

# The 20-column watchlist export template.
WATCHLIST_COLUMNS = [
    "Ticker", "Name", "Sector", "Close", "MA50", "MA200", "RSI14", "AvgVol20", "Volume", "VolumeRatio20",
    "RelToSector20D", "RelToBenchmark20D", "Radar_Pass", "Tech_Confirm", "Buy_Signal", "Suggest_Action",
    "Signal_Light", "Radar_Score", "Data_Updated_At", "Status",
]


def require_columns(df, columns, what="input"):
    """Raise a clear error naming every required column that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
