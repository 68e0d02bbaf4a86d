"""Long averages after extreme closes, one index close per day, and display text at the edges."""

import datetime as dt

from pyspark.sql import functions as F

from candela.functions.text import fixed2, shortest_decimal
from candela.operators.indicators import add_moving_averages
from candela.operators.screener import short_name
from candela.sources.config import benchmark_series


def test_an_extreme_close_only_counts_while_in_the_window(spark):
    start = dt.date(2020, 1, 1)
    closes = [10.0 + i % 7 for i in range(520)]
    closes[5], closes[6] = 1e15, float("inf")
    rows = [("A", start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    out = add_moving_averages(spark.createDataFrame(rows, "Ticker string, Date date, Close double")).orderBy("Date").collect()
    for i, r in enumerate(out):
        for n in (50, 200):
            if i < n - 1:
                assert r[f"MA{n}"] is None
            elif i - n >= 6:
                assert abs(r[f"MA{n}"] - sum(closes[i - n + 1 : i + 1]) / n) < 1e-9


def test_one_index_close_per_day(spark):
    day = dt.date(2021, 1, 4)
    rows = [("M", day, 10.0), ("M", day, 11.0), ("M", day, None), ("M", day + dt.timedelta(1), float("nan")), ("N", day, 99.0)]
    found = benchmark_series(spark.createDataFrame(rows, "Symbol string, Date date, Close double"), "M").collect()
    assert sorted(map(tuple, found)) == [(day, 11.0), (day + dt.timedelta(1), None)]


def test_text_at_the_edges(spark):
    values = spark.createDataFrame([(v,) for v in (-0.0, 10000000.0, 0.0001, 9.0, 1.25, 123456789.5)], "x double")
    assert [r[0] for r in values.select(shortest_decimal(F.col("x"))).collect()] == ["0", "10000000", "0.0001", "9", "1.25", "123456789.5"]
    assert values.select(fixed2(F.col("x"))).first()[0] == "0.00"
    names = spark.createDataFrame([("abc\U00020bb7def",), ("ab\U00020bb7def",), ("abc",), (None,)], "name string")
    assert [r[0] for r in names.select(short_name(F.col("name"))).collect()] == ["abc�", "ab\U00020bb7", "abc", None]
