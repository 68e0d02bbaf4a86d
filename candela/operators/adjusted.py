"""Closes adjusted for dividends and splits, which show in the vendor's daily changes only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.parsing import date_bound, iso_date, plain_number
from candela.functions.windows import prev, series_window
from candela.plans.sizing import join_small
from candela.sources.config import vendor_codes
from candela.sources.vendor import DEFAULT_START, codes_with_bad_dates

# Hours after midnight UTC at which a session is over; a quote landed earlier on its own day is a partial bar.
SESSION_END_UTC = 7


def adjusted_closes(vendor: DataFrame, universe: DataFrame) -> DataFrame:
    """Each ingested bar's Close, its factor and AdjClose, the Close times the factors of all later bars.

    Close less the vendor's change is the previous close as it would have been after a dividend or split; its ratio to
    the previous bar's Close is the factor. It is 1 where a value is missing or not positive, where that previous close
    was itself landed on the day (the bar was revised later), and where the previous bar is a partial one.
    The closes landed for one day are gathered as a set, which the price steps within a daily limit keep small.
    """
    close, change = plain_number("close_px"), plain_number("change_amt")
    latest = F.max(F.struct("fetched_at", close.alias("Close"), change.alias("change"))).alias("last")
    days = vendor.where("trade_day is not null").groupBy("code", "trade_day").agg(latest, F.collect_set(close).alias("landed"))
    day = iso_date("trade_day")
    days = days.where((day >= date_bound(DEFAULT_START)) & (day <= F.current_date())).join(codes_with_bad_dates(vendor), "code", "left_anti")
    session_end = F.unix_date(day).cast("bigint") * 86400 + SESSION_END_UTC * 3600
    bars = days.select("code", day.alias("Date"), "last.Close", "last.change", "landed", (F.unix_seconds("last.fetched_at") < session_end).alias("partial"))

    w = series_window("code")
    implied, before = F.round(F.col("Close") - F.col("change"), 2), F.col("_before")
    dividend = (implied > 0) & (before["Close"] > 0) & ~before["partial"] & ~F.array_contains(before["landed"], implied)
    bars = bars.withColumn("_before", prev(F.struct("Close", "landed", "partial"), 1, w))
    bars = bars.select("code", "Date", "Close", F.when(dividend, implied / before["Close"]).otherwise(1.0).alias("factor"))
    # Newest first, the later bars are those before: one running product.
    later = Window.partitionBy("code").orderBy(F.desc("Date")).rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumn("AdjClose", F.col("Close") * F.coalesce(F.product("factor").over(later), F.lit(1.0)))
    listed = vendor_codes(universe).where("code is not null")
    return join_small(bars, listed, "code", "inner").select("Ticker", "Date", "Close", "factor", "AdjClose")
