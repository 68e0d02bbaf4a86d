"""The written watchlist: its text, its values and the replacement of an older file."""

import csv
import glob
import io

from pyspark.sql import functions as F

from candela.operators.snapshot import watchlist
from candela.schemas import SNAPSHOT_COLUMNS, WATCHLIST_COLUMNS
from candela.sources.csv_file import read_csv_file, write_csv_file

HEADER = (
    "Ticker,Name,Sector,Close,MA50,MA200,RSI14,AvgVol20,Volume,VolumeRatio20,RelToSector20D,RelToBenchmark20D,Radar_Pass,"
    "Tech_Confirm,Buy_Signal,Suggest_Action,Signal_Light,Radar_Score,Data_Updated_At,Status"
)
NAMES = {"000001.SZ": ' Ping "An", Bank ', "000002.SZ": "two\nlines\r\nhere", "600519.SH": "茅台", "600600.SH": "", "900001.SH": None}


def snapshot(spark):
    values = [(t, 0.1 + 0.2, 1e-7, None, 55.5, 1e12, 3.0, 1.5, -0.25, None, 1, 0, "WATCH", "🟡", 45) for t in reversed(NAMES)]
    kinds = ["string", *["double"] * 9, "int", "int", "string", "string", "int"]
    return spark.createDataFrame(values, ", ".join(f"{c} {k}" for c, k in zip(SNAPSHOT_COLUMNS, kinds)))


def test_written_values_and_text(spark, tmp_path):
    lines = [(1, "000001.SZ", "old name", "x"), *((k + 2, t, n, "Banks, large") for k, (t, n) in enumerate(NAMES.items()) if t != "900001.SH")]
    rows = watchlist(snapshot(spark), spark.createDataFrame(lines, "line_no long, Ticker string, Name string, Sector string"))
    path = f"{tmp_path}/tickers.csv"
    write_csv_file(rows.limit(1), path, "Ticker")
    write_csv_file(rows, path, "Ticker")
    assert glob.glob(f"{tmp_path}/*") == [path]

    with open(path, encoding="utf-8", newline="") as f:
        text = f.read()
    assert text.startswith(HEADER + '\n000001.SZ," Ping ""An"", Bank ","Banks, large",0.30000000000000004,')
    plain = list(csv.reader(io.StringIO(text, newline="")))
    assert [r[0] for r in plain[1:]] == sorted(NAMES) and [r[1] for r in plain[1:]] == [n or "" for n in NAMES.values()]

    found = read_csv_file(spark, path, rows.schema).orderBy("line_no").collect()
    assert [r.line_no for r in found] == [1, 2, 3, 4, 5] and {r.header for r in found} == {HEADER}
    assert "\n".join([HEADER, *(r.record for r in found)]) + "\n" == text
    want = rows.withColumn("Name", F.when(F.col("Name") != "", F.col("Name"))).orderBy("Ticker").collect()
    assert [tuple(r[c] for c in WATCHLIST_COLUMNS) for r in found] == [tuple(r) for r in want]
    first = found[0]
    assert (first.Close, first.MA50, first.MA200, first.AvgVol20) == (0.1 + 0.2, 1e-7, None, 1e12)
    assert (first.Suggest_Action, first.Data_Updated_At, first.Status, first.Signal_Light) == (None, None, None, "🟡")


def test_no_shares(spark, tmp_path):
    write_csv_file(snapshot(spark).limit(0), f"{tmp_path}/none.csv", "Ticker")
    assert read_csv_file(spark, f"{tmp_path}/none.csv", snapshot(spark).schema).count() == 0
    with open(f"{tmp_path}/none.csv", encoding="utf-8") as f:
        assert f.read() == ",".join(SNAPSHOT_COLUMNS) + "\n"
