"""Volume flow, directional movement and the views of stored history, on values worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candela.operators import history, volume_flow
from candela.operators.directional import directional_movement
from candela.plans import queries
from candela.plans.ingest import merge_bars
from tests.bars import START, bar_rows, by_date, panel
from tests.conftest import data_root


def day(n):
    return START + dt.timedelta(days=n)


def test_on_balance_volume_skips_missing_closes(spark):
    volumes = [5.0, 6.0, 7.0, 8.0, 9.0]
    bars = panel(spark, bar_rows("A", [10.0, 11.0, None, 11.0, 9.0], volume=lambda i, c: volumes[i]) + bar_rows("B", [1.0, 2.0]))
    assert by_date(volume_flow.on_balance_volume(bars), "A", "OBV") == [0, 6, 6, 6, -3]


def test_money_flow(spark):
    top = bar_rows("A", [10.0] * 21, low=9.0)
    flat = bar_rows("B", [10.0] * 20)
    quiet = bar_rows("C", [10.0] * 20, low=9.0, volume=0.0)
    gap = bar_rows("D", [10.0] * 5 + [None] + [10.0] * 20, low=9.0, high=11.0)
    out = volume_flow.chaikin_money_flow(panel(spark, top + flat + quiet + gap))
    assert by_date(out, "A", "CMF_20") == [None] * 19 + [1.0, 1.0]
    assert by_date(out, "B", "CMF_20")[-1] == 0.0
    assert by_date(out, "C", "CMF_20")[-1] is None
    assert by_date(out, "D", "CMF_20") == [None] * 25 + [0.0]


def test_directional_movement_of_a_steady_rise(spark):
    closes = [float(i) for i in range(1, 41)]
    rise = bar_rows("A", closes, high=lambda i, c: c + 1, low=lambda i, c: c - 1)
    gap = bar_rows("B", [None, *closes], high=lambda i, c: i + 1.0, low=lambda i, c: i - 1.0)
    still = bar_rows("C", [5.0] * 30)
    out = directional_movement(panel(spark, rise + gap + still + bar_rows("D", [None, None])))
    values = by_date(out, "A", "DI_Plus", "DI_Minus", "ADX")
    assert values[:14] == [(None, None, None)] * 14
    assert values[14] == (pytest.approx(50), 0, None) and values[26][2] is None
    assert values[27] == values[-1] == (pytest.approx(50), 0, pytest.approx(100))
    assert by_date(out, "B", "DI_Plus", "DI_Minus", "ADX")[1:] == [tuple(None if x is None else pytest.approx(x) for x in v) for v in values]
    assert by_date(out, "C", "DI_Plus", "DI_Minus", "ADX")[-1] == (0, 0, 0)
    assert by_date(out, "D", "ADX") == [None, None]


def test_directional_movement_follows_the_recursion(spark):
    closes = [10 + (i * 7 % 11) / 3 for i in range(40)]
    bars = bar_rows("A", closes, high=lambda i, c: c + 0.1 * (i % 4), low=lambda i, c: c - 0.2 * (i % 3))
    sums, expected = [0.0, 0.0, 0.0], []
    for i in range(1, 40):
        (_, _, _, h0, l0, c0, *_), (_, _, _, h, low, _, *_) = bars[i - 1], bars[i]
        up, down = h - h0, l0 - low
        moved = (up if up > max(down, 0) else 0, down if down > max(up, 0) else 0, max(h - low, abs(h - c0), abs(low - c0)))
        sums = [s + x if i < 15 else s - s / 14 + x for s, x in zip(sums, moved)]
        if i >= 14:
            expected.append((100 * sums[0] / sums[2], 100 * sums[1] / sums[2]))
    out = by_date(directional_movement(panel(spark, bars)), "A", "DI_Plus", "DI_Minus", "ADX")
    assert [v[:2] for v in out[14:]] == [pytest.approx(x) for x in expected]
    dx = [100 * abs(p - m) / (p + m) for p, m in expected]
    adx = sum(dx[:14]) / 14
    for x, found in zip([None, *dx[14:]], out[27:]):
        adx = adx if x is None else (13 * adx + x) / 14
        assert found[2] == pytest.approx(adx)


def test_weekly_bars(spark):
    # 2020-01-01 is a Wednesday: five days of the first week, which spans the turn of the year, then two of the next.
    rows = bar_rows("A", [3.0, 5.0, 1.0, 4.0, None, 7.0, 8.0], open_=lambda i, c: None if i == 0 else c, volume=2.0)
    out = history.weekly_bars(panel(spark, rows))
    assert by_date(out, "A", "Date", "Open", "High", "Low", "Close", "Volume") == [
        (day(4), 5.0, 5.0, 1.0, 4.0, 10.0), (day(6), 7.0, 8.0, 7.0, 8.0, 4.0),
    ]
    empty = history.weekly_bars(panel(spark, bar_rows("B", [None], volume=None))).first()
    assert empty.Close is None and empty.Volume is None


def test_max_drawdown(spark):
    rows = bar_rows("A", [8.0, 10.0, 9.0, 10.0, 5.0, None, 5.0, 10.0, 12.0, 9.0]) + bar_rows("B", [1.0, 2.0]) + bar_rows("C", [4.0, 1.0, 2.0]) + bar_rows("D", [None, 0.0])
    out = {r.Ticker: tuple(r)[1:] for r in history.max_drawdown(panel(spark, rows)).collect()}
    assert out == {
        "A": (-0.5, day(1), day(4), day(7), -0.25),
        "B": (0.0, None, None, None, 0.0),
        "C": (-0.75, day(0), day(1), None, -0.5),
    }


def test_price_revisions(spark):
    stored = panel(spark, bar_rows("A", [1.0, 2.0, 3.0, None]))
    incoming = panel(spark, bar_rows("A", [1.0, 2.5, None, None, 5.0]))
    out = by_date(history.price_revisions(stored, incoming), "A", "Date", "change", "changed", "old_close", "new_close")
    values = ["Open", "High", "Low", "Close", "AdjClose", "Turnover"]
    assert out == [(day(1), "revised", values, 2.0, 2.5), (day(2), "revised", values, 3.0, None), (day(4), "added", [], None, 5.0)]
    assert history.price_revisions(merge_bars(stored, incoming), incoming).isEmpty()


def test_signal_backtest(spark):
    rows = [("A", day(i), c, i + 1.0, s) for i, (c, s) in enumerate([(1.0, "BUY"), (2.0, "BUY"), (None, "WATCH"), (1.0, "AVOID")])]
    daily = spark.createDataFrame(rows, "Ticker string, Date date, Close double, Bench_Close double, Buy_Signal string")
    out = {(r.Buy_Signal, r.horizon): tuple(r)[2:] for r in history.signal_backtest(daily, (1, 3)).collect()}
    # BUY is followed by +100 % and 0 %, while the index gains 100 % and 50 %.
    assert out == {
        ("BUY", 1): (2, 0.5, 0.5, 2, -0.25),
        ("WATCH", 1): (1, -0.5, 0.0, 1, pytest.approx(-0.5 - 1 / 3)),
        ("BUY", 3): (1, 0.0, 0.0, 1, -3.0),
    }


def test_twenty_bar_excess_is_the_relative_strength(spark):
    root = os.path.join(data_root(), "sf0.001")
    n, excess = queries.signal_backtest(spark, root, (20,)).agg(F.sum("n_excess"), F.sum(F.col("n_excess") * F.col("mean_excess"))).first()
    count, total = queries.benchmark_relative_strength(spark, root).agg(F.count("RelToBenchmark20D"), F.sum("RelToBenchmark20D")).first()
    assert n == count and excess == pytest.approx(total)


def test_scheduled_run_has_a_row_for_each_ingested_ticker(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = queries.scheduled_daily_run(spark, root)
    bars = queries.vendor_bar_ingest(spark, root)
    latest = {r.Ticker: r.close for r in bars.groupBy("Ticker").agg(F.max_by(F.struct("Close"), "Date")["Close"].alias("close")).collect()}
    assert {r.Ticker: r.Close for r in out.collect()} == latest
