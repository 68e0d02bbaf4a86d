"""A simulated portfolio that follows the daily decisions, next to the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.windows import carried, prev, ratio_change, since_start


def signal_portfolio(daily: DataFrame, index: DataFrame | None) -> DataFrame:
    """Day by day, the return and value of all shares rated BUY, held in equal parts, and those of the index.

    ``daily`` has Ticker, Date, Ret1D, Buy_Signal and previous_signal (of the bar before); ``index`` has Date and
    Bench_Close. A share is held from the day after a bar rated BUY until its next bar, suspended days included, on
    which it earns nothing. So a day's holdings are the BUY bars so far less those that a later bar has ended, and the
    bars are summed by day before anything is ordered; only the calendar, a row for each day, meets in one task.
    """
    bought, held = F.col("Buy_Signal") == "BUY", F.col("previous_signal") == "BUY"
    days = daily.groupBy("Date").agg(
        (F.count_if(bought) - F.count_if(held)).alias("_change"),
        F.coalesce(F.sum(F.when(held, F.col("Ret1D"))), F.lit(0.0)).alias("_gain"),
    )
    if index is None:
        index = days.sparkSession.createDataFrame([], "Date date, Bench_Close double")
    # Days on which only the index has a close take part until its latest close is known for every trading day.
    w = Window.orderBy("Date")
    both = days.join(index.select("Date", "Bench_Close"), "Date", "full")
    filled = both.withColumn("_index", carried("Bench_Close", w)).where("_change is not null")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    steps = filled.select(
        "Date", "_gain",
        F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("n_held"),
        F.coalesce(ratio_change(F.col("_index"), prev("_index", 1, w)), F.lit(0.0)).alias("index_return"),
    )
    steps = steps.withColumn("portfolio_return", F.when(F.col("n_held") > 0, F.col("_gain") / F.col("n_held")).otherwise(0.0))

    def value(name: str):
        return F.product(F.col(name) + 1).over(since_start(w))

    return steps.select(
        "Date", "n_held", "portfolio_return", value("portfolio_return").alias("portfolio_value"),
        "index_return", value("index_return").alias("index_value"),
    )
