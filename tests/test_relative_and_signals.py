import datetime as dt

import pytest

from candela.operators import signals as sig
from candela.plans.daily import daily_metrics
from candela.schemas import INDEX_LEVEL_SCHEMA, SECTOR_MAP_SCHEMA
from tests.bars import START, bar_rows, by_date, panel


def _index(spark, closes, symbol="MKT300", skip=()):
    rows = [(symbol, START + dt.timedelta(days=i), c) for i, c in enumerate(closes) if i not in skip]
    return spark.createDataFrame(rows, INDEX_LEVEL_SCHEMA)


def test_lone_sector_member_and_unmapped_ticker(spark):
    closes = [10.0 + (i % 7) for i in range(40)]
    prices = panel(spark, bar_rows("600519.SH", closes) + bar_rows("000858.SZ", closes))
    sectors = spark.createDataFrame([(2, "600519.SH", "食品饮料")], SECTOR_MAP_SCHEMA)
    daily = daily_metrics(prices, _index(spark, [100.0] * 40), sectors)
    lone = by_date(daily, "600519.SH", "RelToSector20D")
    assert all(v is None for v in lone[:20]) and lone[20:] == [0.0] * 20
    assert set(by_date(daily, "000858.SZ", "RelToSector20D")) == {None}


def test_missing_index_dates_carry_the_last_close(spark):
    closes = [10.0 + i for i in range(30)]
    index = _index(spark, [100.0 + 2 * i for i in range(30)], skip={5, 25})
    daily = daily_metrics(panel(spark, bar_rows("600519.SH", closes)), index, None)
    rel = by_date(daily, "600519.SH", "RelToBenchmark20D")
    # Bar 26 (index 25) has no index close: the index value of bar 25 is carried.
    own = closes[25] / closes[5] - 1
    bench = (100.0 + 2 * 24) / (100.0 + 2 * 4) - 1
    assert rel[25] == pytest.approx(own - bench)


def test_without_an_index_everything_is_avoid(spark):
    daily = daily_metrics(panel(spark, bar_rows("600519.SH", [10.0 + (i % 5) for i in range(60)])))
    assert set(by_date(daily, "600519.SH", "Buy_Signal")) == {"AVOID"}
    assert set(by_date(daily, "600519.SH", "RelToBenchmark20D")) == {None}
    assert max(by_date(daily, "600519.SH", "Radar_Score")) <= 70


def test_thresholds_are_inclusive_where_defined(spark):
    df = spark.createDataFrame(
        [(45.0, 1.2), (46.0, 1.19), (48.0, None)], "RSI14 double, VolumeRatio20 double"
    )
    out = sig.add_volume_expansion(sig.add_rsi_ranges(df)).orderBy("RSI14").collect()
    assert [(r.RSI_BearRange, r.RSI_BullRange) for r in out] == [(1, 0), (0, 0), (0, 1)]
    assert [r.Vol_Expansion_Flag for r in out] == [1, 0, 0]


def test_decision_and_lights(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0)], "Radar_Pass int, Tech_Confirm int")
    out = sig.add_decision(df).collect()
    assert [(r.Buy_Signal, r.Signal_Light) for r in out] == [
        ("BUY", "\U0001F7E2"), ("WATCH", "\U0001F7E1"), ("AVOID", "\U0001F534"), ("AVOID", "\U0001F534")
    ]


def test_radar_counts_missing_relative_values_as_zero(spark):
    df = spark.createDataFrame(
        [(None, 0.01, 1, 1, 1, 1, 1), (0.02, None, 0, 0, 0, 0, 0), (None, None, 1, 1, 1, 1, 1)],
        "RelToSector20D double, RelToBenchmark20D double, Tech_Confirm int, MACD_AboveZero int, "
        "GoldenCross_ShortOverLong int, RSI_BullRange int, Vol_Expansion_Flag int",
    )
    out = sig.add_radar(df).collect()
    assert [(r.Radar_Pass, r.Radar_Score) for r in out] == [(1, 90), (1, 30), (0, 70)]
