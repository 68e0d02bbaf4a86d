import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.plans import ingest, queries
from candela.schemas import BAR_SCHEMA, INDEX_QUOTE_SCHEMA, UNIVERSE_SCHEMA, VENDOR_SCHEMA
from candela.sources import config, sinks, vendor

T0 = dt.datetime(2021, 3, 2, 8, 30)


def _quote(code, day, close, fetched, open_="10.00", volume="100"):
    return (code, day, open_, close, "11.00", "9.00", volume, "1000.5", "1", "0.5", "0.05", "0.3", fetched)


@pytest.fixture()
def universe(spark):
    rows = [(2, "600519.SH", "贵州茅台", "食品饮料"), (3, "0700.HK", "腾讯", "传媒"), (4, "600519.sh", "茅台", "食品饮料"),
            (5, "000001.SZ", "平安银行", "银行"), (6, "300750.SZ", "宁德时代", "电力设备"), (7, None, "空", None)]
    return spark.createDataFrame(rows, UNIVERSE_SCHEMA)


@pytest.fixture()
def quotes(spark):
    rows = [
        _quote("600519", "2021-03-01", "1999.00", T0),
        _quote("600519", "2021-03-01", "1999.00", T0),  # an identical repeat
        _quote("600519", "2021-03-01", "2001.50", T0 + dt.timedelta(days=3)),  # a later revision wins
        _quote("600519", "2021-03-02", "--", T0 + dt.timedelta(days=1)),  # unreadable close
        _quote("600519", "2021-03-03", "1,024.50", T0 + dt.timedelta(days=2), volume="NaN"),
        _quote("000001", "2021-03-01", "20.10", T0),
        _quote("000001", "2021-02-30", "20.20", T0),  # an impossible date rejects the code
        _quote("999999", "2021-03-01", "5.00", T0),  # a code nobody lists
    ]
    return spark.createDataFrame(rows, VENDOR_SCHEMA)


def test_vendor_codes(spark, universe):
    got = {r.Ticker: r.code for r in config.vendor_codes(universe).collect()}
    assert got == {"600519.SH": "600519", "0700.HK": None, "600519.sh": None, "000001.SZ": "000001", "300750.SZ": "300750"}


def test_ingest_latest_landing_and_bad_text(spark, universe, quotes):
    bars = vendor.ingest_vendor_bars(quotes, universe).orderBy("Date").collect()
    assert [(r.Ticker, str(r.Date)) for r in bars] == [
        ("600519.SH", "2021-03-01"), ("600519.SH", "2021-03-02"), ("600519.SH", "2021-03-03")
    ]
    assert bars[0].Close == 2001.5 and bars[0].AdjClose == 2001.5
    assert bars[1].Close is None and bars[2].Close is None and bars[2].Volume is None


def test_rejects_with_reasons(spark, universe, quotes):
    got = {r.Ticker: r.reason for r in vendor.ingest_rejects(quotes, universe).collect()}
    assert got == {"0700.HK": "unsupported", "600519.sh": "unsupported", "000001.SZ": "failed", "300750.SZ": "failed"}


def test_date_range_accepts_both_spellings(spark, universe, quotes):
    a = vendor.select_bar_range(quotes, universe, "2021-03-02", "2021-03-03").count()
    b = vendor.select_bar_range(quotes, universe, "20210302", "20210303").count()
    assert a == b == 2


def test_index_ingest_fails_on_an_unreadable_day(spark):
    rows = [("399952", "2021-03-01", "1", "5000.1", "1", "1", "1", "1", T0),
            ("399952", "2021/13/01", "1", "5000.2", "1", "1", "1", "1", T0)]
    quotes = spark.createDataFrame(rows, INDEX_QUOTE_SCHEMA)
    with pytest.raises(Exception, match="unreadable trade_day"):
        vendor.ingest_index_series(quotes, "399952", "MKT500").collect()
    good = spark.createDataFrame(rows[:1], INDEX_QUOTE_SCHEMA)
    assert [tuple(r) for r in vendor.ingest_index_series(good, "399952", "MKT500").collect()] == [
        ("MKT500", dt.date(2021, 3, 1), 5000.1)
    ]


def test_ingest_job_writes_snapshots_and_fails_without_bars(spark, universe, quotes, tmp_path):
    out = ingest.run_vendor_ingest(spark, quotes, universe, str(tmp_path / "bars"), str(tmp_path / "rejects"))
    assert out == {"bars": 1, "rejects": 1}
    assert sinks.read_versioned(spark, str(tmp_path / "bars")).count() == 3
    nothing = quotes.where(F.col("code") == "999999")
    with pytest.raises(RuntimeError):
        ingest.run_vendor_ingest(spark, nothing, universe, str(tmp_path / "bars2"), str(tmp_path / "rejects2"))


def _bar(t, d, c):
    return (t, dt.date(2021, 3, d), c, c, c, c, c, 1.0, c)


def test_upsert_replaces_keys_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "panel")
    sinks.write_versioned(spark.createDataFrame([_bar("A", 1, 1.0), _bar("A", 2, 2.0)], BAR_SCHEMA), root)
    incoming = spark.createDataFrame([_bar("A", 2, 20.0), _bar("A", 3, 30.0)], BAR_SCHEMA)
    ingest.run_price_upsert(spark, root, incoming)
    first = sorted(tuple(r) for r in sinks.read_versioned(spark, root).collect())
    ingest.run_price_upsert(spark, root, incoming)
    second = sorted(tuple(r) for r in sinks.read_versioned(spark, root).collect())
    assert first == second
    assert [(r[1].day, r[5]) for r in first] == [(1, 1.0), (2, 20.0), (3, 30.0)]
    with pytest.raises(ValueError):
        ingest.run_price_upsert(spark, root, incoming.unionByName(incoming))


def test_an_unfinished_snapshot_is_never_read(spark, tmp_path):
    root = tmp_path / "table"
    sinks.write_versioned(spark.createDataFrame([_bar("A", 1, 1.0)], BAR_SCHEMA), str(root))
    (root / "_v00000002-0123abcd").mkdir()  # a write that never committed
    assert sinks.current_version(spark, str(root))[0] == 1
    assert sinks.read_versioned(spark, str(root)).count() == 1


def test_landed_csv_files_keep_all_text(spark, tmp_path):
    header = "code,trade_day,open_px,close_px,high_px,low_px,volume_lots,amount,amplitude_pct,change_pct,change_amt,turnover_rate_pct,fetched_at"
    (tmp_path / "q.csv").write_text(
        header + "\n000001,2021-03-01,010.50,--,11,9,100,1000,1,0.5,0.05,0.3,2021-03-02T08:30:00Z\n", encoding="utf-8"
    )
    rows = vendor.read_landed_quotes(spark, str(tmp_path / "q.csv"), fmt="csv").collect()
    assert rows[0].code == "000001" and rows[0].open_px == "010.50" and rows[0].close_px == "--"
    typed = vendor.normalize_vendor_rows(vendor.read_landed_quotes(spark, str(tmp_path / "q.csv"), fmt="csv")).collect()[0]
    assert typed.Open == 10.5 and typed.Close is None and typed.Date == dt.date(2021, 3, 1)


def test_ingest_job_writes_fails_without_bars_and_reports_silent_tickers(spark, tmp_path):
    at = dt.datetime(2024, 1, 5)
    landed = [(code, day, *["1.0"] * 10, at) for code, day in [("090001", "2024-01-02"), ("090001", "2024-01-03"), ("090002", "2024-01-02")]]

    def folder(name, rows):
        root = tmp_path / name
        spark.createDataFrame(rows, VENDOR_SCHEMA).write.parquet(str(root / "vendor_bars.parquet"))
        tickers = [(i, t, t, "x") for i, t in enumerate(["090001.SZ", "090002.SH", "090003.SZ", "0700.HK"])]
        spark.createDataFrame(tickers, "line_no long, Ticker string, Name string, Sector string").write.parquet(str(root / "universe.parquet"))
        return str(root)

    root = folder("some", landed)
    assert queries.vendor_bar_ingest(spark, root).count() == 3
    newest = dt.date(2024, 1, 3)
    assert sorted(map(tuple, queries.stale_tickers(spark, root).collect())) == [
        ("090002.SH", dt.date(2024, 1, 2), newest, 1), ("090003.SZ", None, newest, 2),
    ]
    with pytest.raises(RuntimeError, match="no bars"):
        queries.vendor_bar_ingest(spark, folder("none", [("099999", *landed[0][1:])]))
