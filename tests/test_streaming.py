import datetime as dt

from candela.schemas import UNIVERSE_SCHEMA, VENDOR_SCHEMA
from candela.sources import vendor
from candela.streaming.bar_ingest import BarIngestStream, landed_stream

T0 = dt.datetime(2021, 3, 2, 8, 30)


def _quote(code, day, close, hours):
    return (code, day, "10.00", close, "11.00", "9.00", "100", "1000.5", "1", "0.5", "0.05", "0.3",
            T0 + dt.timedelta(hours=hours))


def test_stream_resumes_and_ends_equal_to_the_batch_ingest(spark, tmp_path):
    universe = spark.createDataFrame(
        [(2, "600519.SH", "贵州茅台", "食品饮料"), (3, "000001.SZ", "平安银行", "银行")], UNIVERSE_SCHEMA
    )
    first = [_quote("600519", "2021-03-01", "1999.00", 0), _quote("600519", "2021-03-02", "2001.00", 24),
             _quote("000001", "2021-03-01", "20.10", 0)]
    second = [_quote("600519", "2021-03-01", "1998.00", 72),  # a late revision replaces the first print
              _quote("600519", "2021-03-03", "2010.00", 48),
              _quote("000001", "2021-02-30", "20.20", 50)]  # an unreadable day quarantines the code
    landing = tmp_path / "landing"
    spark.createDataFrame(first, VENDOR_SCHEMA).coalesce(1).write.parquet(str(landing / "day1"))
    job = BarIngestStream(str(tmp_path / "tables"))
    job.run(landed_stream(spark, str(landing) + "/*", file_glob="*.parquet")).awaitTermination()
    assert job.bars(spark, universe).count() == 3

    # Stop, land another file, and resume from the same checkpoint.
    spark.createDataFrame(second, VENDOR_SCHEMA).coalesce(1).write.parquet(str(landing / "day2"))
    stream = landed_stream(spark, str(landing) + "/*", file_glob="*.parquet")
    BarIngestStream(str(tmp_path / "tables")).run(stream).awaitTermination()

    streamed = sorted(tuple(r) for r in job.bars(spark, universe).collect())
    batch = sorted(tuple(r) for r in vendor.ingest_vendor_bars(spark.createDataFrame(first + second, VENDOR_SCHEMA), universe).collect())
    assert streamed == batch
    assert [r[5] for r in streamed] == [1998.0, 2001.0, 2010.0]


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    rows = [_quote("600519", "2021-03-01", "1999.00", 0)]
    batch = spark.createDataFrame(rows, VENDOR_SCHEMA)
    job = BarIngestStream(str(tmp_path / "tables"))
    job.process_batch(batch, 0)
    job.process_batch(batch.unionByName(batch), 0)  # the same batch id again, as after a failure
    universe = spark.createDataFrame([(2, "600519.SH", "贵州茅台", "食品饮料")], UNIVERSE_SCHEMA)
    assert job.bars(spark, universe).count() == 1


def test_merged_batches_take_the_place_of_their_parts(spark, tmp_path):
    universe = spark.createDataFrame([(2, "600519.SH", "a", "x"), (3, "000001.SZ", "b", "y"), (4, "000002.SZ", "c", "y")], UNIVERSE_SCHEMA)
    quotes = [[_quote("600519", f"2021-03-0{1 + k % 3}", f"{100 + k}.00", k), _quote("000001", f"2021-03-0{k + 1}", "7.00", k)] for k in range(5)]
    quotes[1].append(_quote("000002", "2021-02-30", "1.00", 1))  # made up: a day that doesn't exist
    quotes[4].append(_quote("000002", "2021-03-01", "1.00", 4))
    job = BarIngestStream(str(tmp_path / "tables"), merge_every=2)
    for k, rows in enumerate(quotes):
        job.process_batch(spark.createDataFrame(rows, VENDOR_SCHEMA), k)
        job.process_batch(spark.createDataFrame(rows, VENDOR_SCHEMA), k)  # replayed, as after a failure
    folders = {f.split("/")[-3] + f.split("/")[-2][:10] for f in job.stored(spark, job.landings).inputFiles()}
    assert folders == {"landings-merged_v00000004", "landings_v00000005"}
    want = vendor.ingest_vendor_bars(spark.createDataFrame(sum(quotes, []), VENDOR_SCHEMA), universe)
    assert sorted(map(tuple, job.bars(spark, universe).collect())) == sorted(map(tuple, want.collect()))
    one = job.bars(spark, universe, codes=spark.createDataFrame([("600519",)], "code string"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, want.where("Ticker = '600519.SH'").collect()))


def test_streamed_snapshot_equals_the_batch_snapshot(spark, tmp_path):

    from candela.operators.snapshot import latest_snapshot
    from candela.plans.daily import daily_metrics
    from candela.schemas import INDEX_LEVEL_SCHEMA, SECTOR_MAP_SCHEMA
    from candela.streaming.signal_update import SignalUpdateStream

    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(45)]
    quotes = []
    for code, base in (("600519", 100.0), ("600036", 40.0), ("000001", 20.0)):
        for i, d in enumerate(days):
            quotes.append(_quote(code, d.isoformat(), f"{base + (i * 7 % 11):.2f}", i * 24 + 10))
    universe = spark.createDataFrame(
        [(2, "600519.SH", "贵州茅台", "食品饮料"), (3, "600036.SH", "招商银行", "银行"), (4, "000001.SZ", "平安银行", "银行")],
        UNIVERSE_SCHEMA,
    )
    sectors = spark.createDataFrame([(2, "600519.SH", "食品饮料"), (3, "600036.SH", "银行"), (4, "000001.SZ", "银行")],
                                    SECTOR_MAP_SCHEMA)
    index = spark.createDataFrame([("MKT300", d, 3000.0 + i) for i, d in enumerate(days)], INDEX_LEVEL_SCHEMA)
    landing = tmp_path / "landing"
    # Three landings: the bank tickers first, then the rest, then a late revision of one bank bar.
    spark.createDataFrame([q for q in quotes if q[0] != "600519"], VENDOR_SCHEMA).coalesce(1).write.parquet(str(landing / "a"))
    spark.createDataFrame([q for q in quotes if q[0] == "600519"], VENDOR_SCHEMA).coalesce(1).write.parquet(str(landing / "b"))
    late = [_quote("000001", days[-1].isoformat(), "25.55", 24 * 60)]
    spark.createDataFrame(late, VENDOR_SCHEMA).coalesce(1).write.parquet(str(landing / "c"))
    job = SignalUpdateStream(str(tmp_path / "tables"), universe, index, sectors)
    job.run(landed_stream(spark, str(landing) + "/*", file_glob="*.parquet", files_per_batch=1)).awaitTermination()
    streamed = sorted(tuple(r) for r in job.current_snapshot(spark).collect())
    bars = vendor.ingest_vendor_bars(spark.createDataFrame(quotes + late, VENDOR_SCHEMA), universe)
    batch = sorted(tuple(r) for r in latest_snapshot(daily_metrics(bars, index, sectors)).collect())
    assert streamed == batch
    assert [r[1] for r in streamed if r[0] == "000001.SZ"] == [25.55]


def test_bars_of_a_batch_are_derived_once(spark, tmp_path, monkeypatch):
    from candela.streaming import signal_update

    used = []
    monkeypatch.setattr(signal_update, "daily_metrics", lambda bars, *a, f=signal_update.daily_metrics, **b: used.append((bars, bars.is_cached)) or f(bars, *a, **b))
    universe = spark.createDataFrame([(2, "600519.SH", "a", "x")], UNIVERSE_SCHEMA)
    job = signal_update.SignalUpdateStream(str(tmp_path), universe, None, None)
    job.process_batch(spark.createDataFrame([_quote("600519", "2021-03-01", "10.50", 0), _quote("600519", "2021-03-02", "10.75", 1)], VENDOR_SCHEMA), 0)
    assert [r.Close for r in job.current_snapshot(spark).collect()] == [10.75]
    [(bars, kept)] = used
    assert kept and not bars.is_cached


def test_registered_jobs_read_a_folder_of_part_files(spark, tmp_path):
    from candela.plans import queries

    days = [f"2021-03-0{d}" for d in range(1, 6)]
    quotes = spark.createDataFrame([_quote("600519", d, "10.50", i) for i, d in enumerate(days)], VENDOR_SCHEMA)
    for name, parts in (("single", None), ("parts", 3)):
        root = tmp_path / name
        target = str(root / "vendor_bars.parquet")
        quotes.repartition(3).write.parquet(target) if parts else quotes.toPandas().pipe(lambda p: (root.mkdir(), p.to_parquet(target, coerce_timestamps="us")))
        spark.createDataFrame([(2, "600519.SH", "a", "b")], UNIVERSE_SCHEMA).write.parquet(str(root / "universe.parquet"))
        streamed = sorted(map(tuple, queries.streaming_bar_ingest(spark, str(root)).collect()))
        assert len(streamed) == 5 and streamed == sorted(map(tuple, queries.vendor_bar_ingest(spark, str(root)).collect()))


def test_a_lost_checkpoint_fails_clearly(spark, tmp_path):
    import pytest

    spark.createDataFrame([_quote("600519", "2021-03-01", "10.50", 0)], VENDOR_SCHEMA).write.parquet(str(tmp_path / "landing"))
    job = BarIngestStream(str(tmp_path / "tables"))
    job.run(landed_stream(spark, str(tmp_path / "landing"))).awaitTermination()
    job.checkpoint = str(tmp_path / "another")
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.run(landed_stream(spark, str(tmp_path / "landing")))
