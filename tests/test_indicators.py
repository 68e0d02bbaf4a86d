import math
import random

import pytest

from candela.operators import indicators as ind
from candela.operators.exponential import add_exponential_averages
from candela.plans.daily import daily_metrics
from tests.bar_by_bar import exponential_mean
from tests.bars import bar_rows, by_date, panel

RAMP = "600519.SH"


@pytest.fixture(scope="module")
def ramp(spark):
    closes = [float(t) for t in range(1, 261)]
    rows = bar_rows(RAMP, closes, high=lambda i, c: c + 1, low=lambda i, c: c - 1, volume=100.0)
    return daily_metrics(panel(spark, rows)).cache()


def test_moving_average_warm_up(ramp):
    ma20 = by_date(ramp, RAMP, "MA20")
    assert all(v is None for v in ma20[:19])
    assert ma20[19] == pytest.approx(10.5)
    assert by_date(ramp, RAMP, "MA200")[198] is None
    assert by_date(ramp, RAMP, "MA200")[199] == pytest.approx(100.5)


def test_bollinger_stochastic_range_vwap_on_a_ramp(ramp):
    upper = by_date(ramp, RAMP, "BB_Upper")
    assert upper[19] == pytest.approx(10.5 + 2 * math.sqrt(35))
    assert by_date(ramp, RAMP, "Stoch_K")[13:] == pytest.approx([14 / 15] * (260 - 13))
    assert by_date(ramp, RAMP, "ATR14")[13:] == pytest.approx([2.0] * (260 - 13))
    vwap = by_date(ramp, RAMP, "VWAP")
    assert vwap == pytest.approx([(t + 1) / 2 for t in range(1, 261)])


def test_unbroken_rise_has_no_rsi_and_is_never_bought(ramp):
    assert all(v is None for v in by_date(ramp, RAMP, "RSI14"))
    assert "BUY" not in by_date(ramp, RAMP, "Buy_Signal")


def test_fall_gives_zero_rsi_and_death_cross_state(spark):
    closes = [float(t) for t in range(260, 0, -1)]
    daily = daily_metrics(panel(spark, bar_rows("000001.SZ", closes)))
    rsi = by_date(daily, "000001.SZ", "RSI14")
    assert all(v is None for v in rsi[:14]) and rsi[14:] == pytest.approx([0.0] * (260 - 14))
    death = by_date(daily, "000001.SZ", "DeathCross_ShortUnderLong")
    assert death[:199] == [0] * 199 and set(death[199:]) == {1}


def test_flat_prices_give_exact_averages_and_no_ratios(spark):
    daily = daily_metrics(panel(spark, bar_rows("600000.SH", [10.1] * 220)))
    row = daily.orderBy("Date").collect()[-1]
    assert row.MA200 == 10.1 and row.MA20 == 10.1 and row.BB_Middle == 10.1
    assert row.BB_Width == 0.0
    assert row.BB_PctB is None and row.Stoch_K is None and row.RSI14 is None
    assert row.BB_Breakout_Upper == 0 and row.BB_Breakdown_Lower == 0 and row.Tech_Confirm == 0


def test_zero_volume_gives_null_vwap_and_ratio(spark):
    daily = daily_metrics(panel(spark, bar_rows("600001.SH", [float(10 + i % 3) for i in range(40)], volume=0.0)))
    assert set(by_date(daily, "600001.SH", "VWAP")) == {None}
    assert set(by_date(daily, "600001.SH", "VolumeRatio20")) == {None}


def test_exponential_averages_hand_cases(spark):
    df = add_exponential_averages(panel(spark, bar_rows("600002.SH", [10.0, 12.0, 15.0])), ema=True, macd=True)
    # Span-4 values from the definition, scaled to the spans used: check span 4 directly below.
    from candela.operators.exponential import adjusted_ema, unadjusted_ema
    import pandas as pd

    s = pd.Series([10.0, 12.0, 15.0])
    assert list(unadjusted_ema(s, 4)) == pytest.approx([10, 10.8, 12.48])
    assert list(adjusted_ema(s, 4)) == pytest.approx([10, 11.25, 13.163265], rel=1e-6)
    gap = pd.Series([10.0, None, 12.0, 15.0])
    assert list(unadjusted_ema(gap, 4)) == pytest.approx([10, 10, 11.052632, 12.631579], rel=1e-6)
    assert by_date(df, "600002.SH", "EMA20")[0] == 10.0


def test_exponential_stage_matches_brute_force_with_gaps(spark):
    rng = random.Random(7)
    rows, series = [], {}
    for t in ["600010.SH", "000010.SZ", "300010.SZ"]:
        closes = [None if rng.random() < 0.1 else round(rng.uniform(5, 50), 2) for _ in range(300)]
        closes[0] = None  # a ticker whose first bar has no close
        series[t] = closes
        rows += bar_rows(t, closes)
    df = add_exponential_averages(panel(spark, rows), ema=True, macd=True)
    for t, closes in series.items():
        got = by_date(df, t, "EMA20", "EMA200", "MACD_Line", "MACD_Signal")
        ema20 = exponential_mean(closes, 20, False)
        ema200 = exponential_mean(closes, 200, False)
        line = [None if a is None else a - b for a, b in zip(exponential_mean(closes, 12, True), exponential_mean(closes, 26, True))]
        signal = exponential_mean(line, 9, True)
        for i, (e20, e200, ln, sg) in enumerate(got):
            for mine, want in ((e20, ema20[i]), (e200, ema200[i]), (ln, line[i]), (sg, signal[i])):
                if want is None:
                    assert mine is None or math.isnan(mine)
                else:
                    assert mine == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_returns_carry_forward_over_missing_closes(spark):
    df = ind.add_period_returns(panel(spark, bar_rows("600003.SH", [10.0, None, 12.0, 15.0])))
    assert by_date(df, "600003.SH", "Ret1D") == [None, pytest.approx(0.0), pytest.approx(0.2), pytest.approx(0.25)]


def test_first_bars_cross_when_close_moves(spark):
    daily = daily_metrics(panel(spark, bar_rows("600004.SH", [10.0, 11.0])))
    assert by_date(daily, "600004.SH", "MACD_Line")[0] == 0.0
    assert by_date(daily, "600004.SH", "MACD_BullCross") == [0, 1]


def test_a_ticker_is_unaffected_by_others(spark):
    rng = random.Random(3)
    a = bar_rows("600005.SH", [round(rng.uniform(9, 11), 2) for _ in range(230)])
    b = bar_rows("600006.SH", [round(rng.uniform(20, 30), 2) for _ in range(230)])
    alone = daily_metrics(panel(spark, a)).drop("Bench_Close", "Sector", "Sector_Close")
    both = daily_metrics(panel(spark, a + b)).drop("Bench_Close", "Sector", "Sector_Close")
    cols = [c for c in alone.columns if c not in ("Ticker", "Date")]
    assert by_date(alone, "600005.SH", *cols) == by_date(both, "600005.SH", *cols)


def test_score_is_a_multiple_of_five_within_bounds(ramp):
    scores = set(by_date(ramp, RAMP, "Radar_Score"))
    assert all(0 <= s <= 100 and s % 5 == 0 for s in scores)


def test_exponential_columns_are_null_not_nan_before_the_first_close(spark):
    from pyspark.sql import functions as F

    df = add_exponential_averages(panel(spark, bar_rows("600007.SH", [None, None, 10.0, 12.0])), crosses=True)
    rows = df.orderBy("Date").select(
        F.col("EMA20").isNull().alias("ema_null"), F.col("MACD_Signal").isNull().alias("signal_null"),
        F.isnan("EMA20").alias("ema_nan"), "MACD_BullCross",
    ).collect()
    assert [(r.ema_null, r.signal_null) for r in rows] == [(True, True), (True, True), (False, False), (False, False)]
    assert not any(r.ema_nan for r in rows)
    assert [r.MACD_BullCross for r in rows] == [0, 0, 0, 1]
