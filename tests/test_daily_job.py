import datetime as dt
import glob

import pytest

from candela.plans.daily import run_daily_job
from candela.schemas import INDEX_LEVEL_SCHEMA, SECTOR_MAP_SCHEMA, UNIVERSE_SCHEMA, WATCHLIST_COLUMNS
from candela.sources import sinks
from candela.sources.prices import conform_prices
from tests.bars import START, bar_rows, panel


def test_daily_job_writes_daily_snapshot_and_watchlist(spark, tmp_path):
    prices = panel(spark, bar_rows("600519.SH", [10.0 + (i % 9) for i in range(60)])
                   + bar_rows("000001.SZ", [20.0 - (i % 4) for i in range(50)]))
    index = spark.createDataFrame([("MKT300", START + dt.timedelta(days=i), 100.0 + i) for i in range(60)], INDEX_LEVEL_SCHEMA)
    sectors = spark.createDataFrame([(2, "600519.SH", "食品饮料"), (3, "000001.SZ", "银行")], SECTOR_MAP_SCHEMA)
    universe = spark.createDataFrame([(2, "600519.SH", "贵州茅台", "食品饮料"), (3, "000001.SZ", "平安银行", "银行")], UNIVERSE_SCHEMA)
    out = run_daily_job(spark, prices, index, sectors, universe, str(tmp_path))
    assert out == {"daily": 1, "snapshot": 1, "watchlist": 1}
    assert sinks.read_versioned(spark, str(tmp_path / "daily")).count() == 110
    snap = sinks.read_versioned(spark, str(tmp_path / "snapshot")).collect()
    assert sorted(r.Ticker for r in snap) == ["000001.SZ", "600519.SH"]
    csv = glob.glob(str(tmp_path / "watchlist" / "_v00000001-*" / "*.csv"))
    assert len(csv) == 1
    header = open(csv[0], encoding="utf-8").readline().strip().split(",")
    assert header == WATCHLIST_COLUMNS


def test_daily_job_rejects_conflicting_bars(spark, tmp_path):
    rows = bar_rows("600519.SH", [10.0, 11.0])
    conflict = list(rows[1])
    conflict[5] = 12.0  # the same (Ticker, Date) with another close
    with pytest.raises(ValueError, match="share a key"):
        run_daily_job(spark, panel(spark, rows + [tuple(conflict)]), None, None, None, str(tmp_path))


def test_price_scan_names_a_missing_column(spark):
    df = spark.createDataFrame([("600519.SH", START, 1.0)], "Ticker string, Date date, Close double")
    with pytest.raises(ValueError, match="Open"):
        conform_prices(df)


def test_price_csv_round_trip_reads_nan_as_null(spark, tmp_path):
    from candela.sources.prices import read_prices
    from candela.sources.sinks import write_csv_export

    rows = bar_rows("600519.SH", [10.0, float("nan"), 12.0])
    root = str(tmp_path / "prices")
    write_csv_export(panel(spark, rows), root)
    current = sinks.current_version(spark, root)[1]
    back = read_prices(spark, current, fmt="csv").orderBy("Date").collect()
    assert [r.Close for r in back] == [10.0, None, 12.0]
    assert back[0].Date == START


def test_a_missing_index_table_is_not_an_error(spark, tmp_path):
    from candela.plans import queries

    assert queries.benchmark_series(spark, str(tmp_path)).count() == 0


def test_rows_are_only_compared_whole_when_a_key_repeats(spark, tmp_path, monkeypatch):
    from candela.plans import daily

    seen = []
    monkeypatch.setattr(daily, "distinct_bars", lambda prices, drop=daily.distinct_bars: seen.append(1) or drop(prices))
    rows = bar_rows("600519.SH", [10.0, 11.0, 12.0])
    run_daily_job(spark, panel(spark, rows), None, None, None, str(tmp_path / "once"))
    assert not seen
    run_daily_job(spark, panel(spark, rows + rows), None, None, None, str(tmp_path / "twice"))
    assert seen
    once, twice = (sorted(map(str, spark.read.parquet(str(tmp_path / f"{t}/daily/*")).collect())) for t in ("once", "twice"))
    assert once == twice and len(once) == 3
