"""Turning points, adjusted closes, the followed portfolio, peers, past patterns and the refreshed screener."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from candela.operators import patterns, peers, portfolio, turning_points
from candela.operators.adjusted import adjusted_closes
from candela.plans import queries
from candela.plans.ingest import run_screener_refresh
from candela.schemas import SCREENER_NUMBER_COLUMNS, VENDOR_SCHEMA
from candela.sources.screener import read_screener_csv, screener_scan
from tests.bars import START, bar_rows, by_date, panel
from tests.conftest import data_root


def day(n):
    return START + dt.timedelta(days=n)


def test_rsi_divergence(spark):
    def rows(ticker, closes, rsi):
        return [(ticker, day(i), c, r) for i, (c, r) in enumerate(zip(closes, rsi))]

    data = rows("A", [5.0, 3.0, 6.0, 2.0, 7.0, 4.0], [50.0, 30.0, 60.0, 40.0, 55.0, 50.0])
    data += rows("B", [5.0, 3.0, 5.0, 2.0, None, 1.0, 5.0], [50.0, 30.0, 50.0, 40.0, None, 50.0, 60.0])
    data += rows("C", [5.0, 3.0, 5.0, 2.0, 5.0], [50.0, None, 50.0, 40.0, 50.0])
    out = turning_points.rsi_divergence(spark.createDataFrame(data, "Ticker string, Date date, Close double, RSI14 double"), span=1)
    # B's second and third low each lack a close beside them; C's first low has no RSI to compare with.
    assert sorted(map(tuple, out.collect())) == [
        ("A", day(3), "bullish", day(1), day(4), 2.0, 40.0),
        ("A", day(4), "bearish", day(2), day(5), 7.0, 55.0),
    ]


def landed(spark, rows):
    """Made-up vendor quotes (day, close, change, hours after midnight UTC at which they landed)."""
    blank = dict.fromkeys(VENDOR_SCHEMA.fieldNames())
    quotes = [
        {**blank, "code": "000001", "trade_day": day(d).isoformat(), "close_px": close, "change_amt": change,
         "fetched_at": dt.datetime.combine(day(d), dt.time(), dt.timezone.utc) + dt.timedelta(hours=hours)}
        for d, close, change, hours in rows
    ]
    return spark.createDataFrame([tuple(q.values()) for q in quotes], VENDOR_SCHEMA)


@pytest.mark.parametrize(
    ("rows", "factors", "adjusted"),
    [
        ([(0, "10", "0", 24), (1, "5.5", "0.5", 24)], [1, 0.5], [5, 5.5]),
        ([(0, "10", "0", 24), (1, "5.5", "0.5", 24), (2, "4.4", "0", 24)], [1, 0.5, 0.8], [4, 4.4, 4.4]),
        # The change refers to a close that was landed first and revised afterwards.
        ([(0, "9", "0", 24), (0, "10", "0", 48), (1, "9.5", "0.5", 24)], [1, 1], [10, 9.5]),
        # The bar before is a quote from within the session.
        ([(0, "10", "0", 6), (1, "5.5", "0.5", 24)], [1, 1], [10, 5.5]),
        ([(0, "10", "0", 7), (1, "5.5", "0.5", 24)], [1, 0.5], [5, 5.5]),
        ([(0, "10", "0", 24), (1, "--", "0.5", 24), (2, "5", "--", 24)], [1, 1, 1], [10, None, 5]),
    ],
)
def test_adjusted_closes(spark, rows, factors, adjusted):
    universe = spark.createDataFrame([("000001.SZ",), ("000001.SZ",), ("000002.SZ",), (None,)], "Ticker string")
    out = adjusted_closes(landed(spark, rows), universe)
    assert by_date(out, "000001.SZ", "factor", "AdjClose") == [(pytest.approx(f), a if a is None else pytest.approx(a)) for f, a in zip(factors, adjusted)]


def test_adjusted_closes_have_the_ingested_bars(spark):
    root = os.path.join(data_root(), "sf0.001")
    bars, out = queries.vendor_bar_ingest(spark, root), queries.adjusted_closes(spark, root)
    assert bars.select("Ticker", "Date").exceptAll(out.select("Ticker", "Date")).isEmpty() and bars.count() == out.count()


def test_signal_portfolio(spark):
    rows = [
        ("A", day(0), None, "BUY", None), ("A", day(1), 0.1, "AVOID", "BUY"), ("A", day(2), 0.5, "AVOID", "AVOID"),
        ("B", day(0), None, "BUY", None), ("B", day(4), -0.2, "WATCH", "BUY"), ("C", day(5), None, "WATCH", None),
    ]
    daily = spark.createDataFrame(rows, "Ticker string, Date date, Ret1D double, Buy_Signal string, previous_signal string")
    # The index has a close on day 3, on which no share trades, and none on days 0 and 4.
    index = spark.createDataFrame([(day(1), 100.0), (day(2), None), (day(3), 110.0), (day(5), 99.0)], "Date date, Bench_Close double")
    out = [tuple(r) for r in portfolio.signal_portfolio(daily, index).orderBy("Date").collect()]
    expected = [(0, 0, 0.0, 1.0, 0.0, 1.0), (1, 2, 0.05, 1.05, 0.0, 1.0), (2, 1, 0.0, 1.05, 0.0, 1.0), (4, 1, -0.2, 0.84, 0.1, 1.1), (5, 0, 0.0, 0.84, -0.1, 0.99)]
    assert out == [(day(d), n, *map(pytest.approx, values)) for d, n, *values in expected]
    alone = portfolio.signal_portfolio(daily, None).orderBy("Date").collect()
    assert [r.portfolio_value for r in alone] == [r[3] for r in out] and {r.index_value for r in alone} == {1.0}


def test_portfolio_holds_what_was_rated_buy_last(spark):
    root = os.path.join(data_root(), "sf0.01")
    rated = queries.buy_decision(spark, root).toPandas().sort_values("Date")
    returns = queries.period_returns(spark, root).toPandas().set_index(["Ticker", "Date"]).Ret1D.fillna(0.0).to_dict()
    latest, expected = {}, {}
    for date, rows in rated.groupby("Date"):
        held = [t for t, signal in latest.items() if signal == "BUY"]
        expected[date] = (len(held), sum(returns.get((t, date), 0.0) for t in held) / max(len(held), 1))
        latest.update(zip(rows.Ticker, rows.Buy_Signal))
    out = {r.Date: (r.n_held, r.portfolio_return) for r in queries.signal_portfolio(spark, root).collect()}
    assert out.keys() == expected.keys() and max(n for n, _ in out.values()) > 0
    assert all(out[d][0] == n and out[d][1] == pytest.approx(r) for d, (n, r) in expected.items())


def test_correlated_peers_match_pairwise_correlations(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 6)
    rng = np.random.default_rng(3)
    days = pd.date_range("2020-06-01", "2021-04-30", freq="B")
    common = rng.normal(0, 0.02, len(days))
    wide = pd.DataFrame({f"T{i:02}": common * rng.normal() + rng.normal(0, 0.01, len(days)) for i in range(20)}, index=days)
    wide = wide.mask(rng.random(wide.shape) < 0.1)
    wide["flat"], wide["steady"], wide["short"] = 0.0, 0.01, wide["T00"].where(np.arange(len(days)) < 50)
    # All returns but one are equal, and that one is missing for some of the others.
    wide["once"] = np.where(np.arange(len(days)) == 30, 0.5, 0.01)
    long = wide.rename_axis("Date").reset_index().melt("Date", var_name="Ticker", value_name="Ret1D").dropna()
    returns = spark.createDataFrame(long.assign(Date=long.Date.dt.date), "Date date, Ticker string, Ret1D double")
    out = {(r.year, r.Ticker, r["rank"]): (r.peer, r.correlation, r.n_days) for r in peers.correlated_peers(returns, 24, k=4).collect()}
    expected = {}
    for year, part in wide.groupby(wide.index.year):
        for own in part:
            found = []
            for other in part.columns.drop(own):
                both = part[[own, other]].dropna()
                if len(both) >= 60 and both.nunique().min() > 1:
                    found.append((-both.corr().iloc[0, 1], other, len(both)))
            expected |= {(year, own, i + 1): (other, pytest.approx(-c, abs=1e-9), n) for i, (c, other, n) in enumerate(sorted(found)[:4])}
    assert out == expected and {t for _, t, _ in out}.isdisjoint({"flat", "steady", "short"})


def test_similar_patterns_match_all_stretches(spark, monkeypatch):
    monkeypatch.setattr(patterns, "HISTORY_BLOCK", 2)
    monkeypatch.setattr(patterns, "PATTERN_BLOCK", 3)
    rng = np.random.default_rng(5)
    closes = {f"T{i}": [round(float(c), 2) for c in 20 + rng.normal(0, 1, 30 + 3 * i).cumsum()] for i in range(7)}
    closes["T2"][12] = None
    closes["T3"][-1] = None
    closes |= {"flat": [5.0] * 30, "new": closes["T1"][:7], "tiny": [1.0, 2.0]}
    bars = panel(spark, [row for t, c in closes.items() for row in bar_rows(t, c)])
    out = {(r.Ticker, r["rank"]): tuple(r)[2:] for r in patterns.similar_patterns(bars, 10, k=3, length=5).collect()}

    def usable(stretch):
        return len(stretch) == 5 and None not in stretch and len(set(stretch)) > 1

    expected = {}
    for own, c in closes.items():
        if not usable(c[-5:]):
            continue
        best = []
        for other, past in closes.items():
            at = [(np.corrcoef(c[-5:], past[s : s + 5])[0, 1], s) for s in range(len(past) - 9) if usable(past[s : s + 5])]
            if at:
                similarity, s = max(at)
                after = past[s + 9]
                best.append((-similarity, other, day(s), day(s + 4), None if after is None else pytest.approx(after / past[s + 4] - 1)))
        expected |= {(own, i + 1): (other, first, last, pytest.approx(-s), later) for i, (s, other, first, last, later) in enumerate(sorted(best, key=lambda b: b[:2])[:3])}
    assert out == expected and len(out) > 15


def test_repeated_pattern_blocks_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(patterns, "HISTORY_BLOCK", 2)
    monkeypatch.setattr(patterns, "CHUNK", 2)
    rng = np.random.default_rng(6)
    bars = panel(spark, [row for t in "ABCDEFG" for row in bar_rows(t, [float(c) for c in 50 + rng.normal(0, 1, 24).cumsum()])])
    out = patterns.similar_patterns(bars, 7, k=7, length=5)
    assert len(out.collect()) == 49
    out.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_screener_refresh(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    export = spark.read.parquet(f"{root}/screener.parquet")
    bars = queries.price_scan(spark, root).dropDuplicates()
    run_screener_refresh(export, bars, str(tmp_path / "first"))
    fresh = spark.read.parquet(str(tmp_path / "first/rows")).orderBy("line_no").toPandas()
    before = screener_scan(export).orderBy("line_no").toPandas()
    latest = bars.where("Close > 0").orderBy("Date").toPandas().groupby("Ticker").last()
    assert len(fresh) == len(before) and fresh.price_date.notna().any()
    for new, old in zip(fresh.itertuples(), before.itertuples()):
        price = latest.Close.get(new.symbol, old.current_price)
        assert new.current_price == price and new.price_date == latest.Date.get(new.symbol)
        assert new.pe_ratio == pytest.approx(old.pe_ratio * (price / old.current_price if old.current_price > 0 else 1))

    written = read_screener_csv(spark, str(tmp_path / "first/screener.csv"))
    run_screener_refresh(written, bars, str(tmp_path / "second"))
    again = spark.read.parquet(str(tmp_path / "second/rows")).orderBy("line_no").toPandas()
    assert again.symbol.tolist() == fresh.symbol.tolist()
    assert np.allclose(again[SCREENER_NUMBER_COLUMNS], fresh[SCREENER_NUMBER_COLUMNS], rtol=1e-12)
