"""Indicator values worked out by hand: at the first bar that can have one, and across a missing price."""

import math

import pytest

from candela.plans.daily import daily_metrics, daily_template
from tests.bars import bar_rows, by_date, panel

T = "600519.SH"


@pytest.fixture(scope="module")
def squares(spark):
    """Bar i (from 1) closes at i squared, one unit inside its high and two inside its low, and opens at 10 i."""
    closes = [float(i * i) for i in range(1, 91)]
    rows = bar_rows(T, closes, high=lambda i, c: c + 1, low=lambda i, c: c - 2, open_=lambda i, c: 10.0 * (i + 1))
    return daily_metrics(panel(spark, rows)).cache()


@pytest.fixture(scope="module")
def gap(spark):
    """The same up to bar 60, but bar 31 has no prices."""
    rows = [list(r) for r in bar_rows(T, [float(i * i) for i in range(1, 61)], high=lambda i, c: c + 1, low=lambda i, c: c - 2, open_=lambda i, c: 10.0 * (i + 1))]
    rows[30][2:7] = [None] * 5
    return daily_metrics(panel(spark, [tuple(r) for r in rows])).cache()


def filled(values):
    """The bars (from 1) that have a value."""
    return [i for i, v in enumerate(values, 1) if v is not None]


def midpoint(first, last):
    """Half of the highest high and the lowest low of bars first to last."""
    return (last**2 + 1 + first**2 - 2) / 2


def test_ichimoku_lines(squares, gap):
    tenkan, kijun = by_date(squares, T, "Ichimoku_Tenkan"), by_date(squares, T, "Ichimoku_Kijun")
    assert filled(tenkan)[0] == 9 and tenkan[8] == midpoint(1, 9) == 40.5
    assert filled(kijun)[0] == 26 and kijun[25] == midpoint(1, 26) == 338.0
    assert filled(by_date(gap, T, "Ichimoku_Tenkan")) == [*range(9, 31), *range(40, 61)]
    assert filled(by_date(gap, T, "Ichimoku_Kijun")) == [*range(26, 31), *range(57, 61)]


def test_ichimoku_cloud_lags_26_bars(squares, gap):
    a, b = by_date(squares, T, "Ichimoku_SenkouA"), by_date(squares, T, "Ichimoku_SenkouB")
    assert filled(a)[0] == 52 and a[51] == (midpoint(18, 26) + midpoint(1, 26)) / 2
    assert filled(b)[0] == 78 and b[77] == midpoint(1, 52) == 1352.0
    assert filled(by_date(gap, T, "Ichimoku_SenkouA")) == [*range(52, 57)]
    assert filled(by_date(gap, T, "Ichimoku_SenkouB")) == []


def test_lagging_span_looks_26_bars_ahead(squares, gap):
    chikou = by_date(squares, T, "Ichimoku_Chikou")
    assert chikou[0] == 27.0**2 and filled(chikou) == [*range(1, 65)]
    assert filled(by_date(gap, T, "Ichimoku_Chikou")) == [*range(1, 5), *range(6, 35)]


def test_smoothed_stochastic(squares, gap):
    def k(i):
        low, high = (i - 13) ** 2 - 2, i**2 + 1
        return (i**2 - low) / (high - low)

    d = by_date(squares, T, "Stoch_D")
    assert filled(d)[0] == 16 and d[15] == pytest.approx((k(14) + k(15) + k(16)) / 3)
    assert filled(by_date(gap, T, "Stoch_D")) == [*range(16, 31), *range(47, 61)]


def test_rate_of_change_reads_over_a_missing_close(squares, gap):
    roc = by_date(squares, T, "ROC_20")
    assert filled(roc)[0] == 21 and roc[20] == pytest.approx(21**2 / 1 - 1) and roc[39] == pytest.approx(3.0)
    assert by_date(gap, T, "ROC_20")[30] == pytest.approx(30**2 / 11**2 - 1)
    assert by_date(gap, T, "ROC_20")[50] == pytest.approx(51**2 / 30**2 - 1)


def test_historical_volatility(squares, gap):
    def volatility(returns):
        mean = sum(returns) / 20
        return math.sqrt(sum((r - mean) ** 2 for r in returns) / 19 * 252)

    hv = by_date(squares, T, "HV20")
    assert filled(hv)[0] == 21 and hv[20] == pytest.approx(volatility([i**2 / (i - 1) ** 2 - 1 for i in range(2, 22)]))
    known = {i: i * i for i in range(1, 61)} | {31: 30 * 30}
    assert by_date(gap, T, "HV20")[39] == pytest.approx(volatility([known[i] / known[i - 1] - 1 for i in range(21, 41)]))


def test_opening_gap_needs_the_close_just_before(squares, gap):
    found = by_date(squares, T, "Gap_Pct")
    assert filled(found)[0] == 2 and found[1] == pytest.approx(20 / 1 - 1) and found[9] == pytest.approx(100 / 81 - 1)
    assert [i for i in range(2, 61) if i not in filled(by_date(gap, T, "Gap_Pct"))] == [31, 32]


def test_band_width_and_place_in_the_band(squares, gap):
    closes = [i * i for i in range(1, 21)]
    mean = sum(closes) / 20
    deviation = math.sqrt(sum((c - mean) ** 2 for c in closes) / 19)
    width, place = by_date(squares, T, "BB_Width"), by_date(squares, T, "BB_PctB")
    assert filled(width)[0] == filled(place)[0] == 20 and mean == 143.5
    assert width[19] == pytest.approx(4 * deviation / mean)
    assert place[19] == pytest.approx((400 - mean + 2 * deviation) / (4 * deviation))
    assert filled(by_date(gap, T, "BB_Width")) == filled(by_date(gap, T, "BB_PctB")) == [*range(20, 31), *range(51, 61)]


def test_daily_export_has_its_columns_in_order(squares):
    exported = daily_template(squares)
    assert ",".join(exported.columns) == (
        "Ticker,Date,Open,High,Low,Close,AdjClose,Volume,Turnover,MA20,MA50,MA200,EMA20,EMA50,EMA200,BB_Middle,BB_Upper,BB_Lower,BB_Width,"
        "BB_PctB,Ichimoku_Tenkan,Ichimoku_Kijun,Ichimoku_SenkouA,Ichimoku_SenkouB,Ichimoku_Chikou,MACD_Line,MACD_Signal,MACD_Hist,RSI14,"
        "Stoch_K,Stoch_D,ROC_20,ADX,DI_Plus,DI_Minus,ATR14,HV20,Gap_Pct,VWAP,OBV,CMF_20,AvgVol20,VolumeRatio20,Ret1D,Ret5D,Ret20D,"
        "RelToSector20D,RelToBenchmark20D,GoldenCross_ShortOverLong,DeathCross_ShortUnderLong,BB_Breakout_Upper,BB_Breakdown_Lower,"
        "MACD_AboveZero,MACD_BullCross,MACD_BearCross,RSI_BullRange,RSI_BearRange,RSI_Divergence_Flag,ATR_Breakout_Flag,"
        "Vol_Expansion_Flag,Radar_Pass,Tech_Confirm,Buy_Signal,Signal_Light,Radar_Score"
    )
    row = exported.orderBy("Date").collect()[59]
    assert (row.Open, row.High, row.Low, row.Close, row.Volume, row.Turnover) == (600.0, 3601.0, 3598.0, 3600.0, 100.0, 360000.0)
    assert row.MA50 == pytest.approx(sum(i * i for i in range(11, 61)) / 50) and row.MA200 is None and row.RSI14 is None
    assert row.ATR14 == pytest.approx(3.0) and row.VolumeRatio20 == 1.0 and row.Ret5D == pytest.approx(3600 / 55**2 - 1)
    assert (row.ADX, row.OBV, row.RelToSector20D, row.Radar_Pass, row.Tech_Confirm) == (None, None, None, 0, 0)
    assert (row.MACD_AboveZero, row.Radar_Score, row.Buy_Signal, row.Signal_Light) == (1, 15, "AVOID", "🔴")
