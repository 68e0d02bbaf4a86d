"""Views of the stored history: weekly bars, drawdowns, revisions, and how decisions turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.windows import carried, prev, ratio_change, series_window, since_start
from candela.plans.sizing import join_small
from candela.schemas import BAR_COLUMNS

KEY = ["Ticker", "Date"]


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar for each ticker and week (Monday to Sunday) with bars, dated by the week's last one.

    Nulls are passed over; a column with nothing else is null.
    """

    def dated(column: str):
        return F.when(F.col(column).isNotNull(), F.col("Date"))

    weeks = bars.where("Date is not null").groupBy("Ticker", F.date_trunc("week", "Date").alias("_week")).agg(
        F.max("Date").alias("Date"),
        F.min_by("Open", dated("Open")).alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        *(F.max_by(c, dated(c)).alias(c) for c in ("Close", "AdjClose")),
        *(F.sum(c).alias(c) for c in ("Volume", "Turnover")),
    )
    return weeks.select(*BAR_COLUMNS)


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Each ticker's deepest fall below its highest close so far, with the dates of peak, trough and recovery.

    Bars without a positive Close are left out. The history is cut into stretches that begin whenever the highest close
    is reached again, so a stretch ends in its recovery and one pass finds every date.
    """
    w = series_window()
    # The highest close so far and the first day it was reached (more days before 9999-12-31 are earlier).
    peak = F.max(F.struct("Close", F.date_diff(F.lit("9999-12-31").cast("date"), F.col("Date")).alias("days"))).over(since_start(w))
    falls = bars.where("Close > 0 and not isnan(Close)").select(*KEY, "Close", peak.alias("_peak"))
    falls = falls.select(
        *KEY,
        (F.col("Close") / F.col("_peak.Close") - 1).alias("fall"),
        F.date_sub(F.lit("9999-12-31").cast("date"), F.col("_peak.days")).alias("peak_date"),
        carried(F.when(F.col("Close") == F.col("_peak.Close"), F.col("Date")), w).alias("since"),
    )
    stretches = falls.groupBy("Ticker", "since").agg(
        F.min(F.struct("fall", "Date", "peak_date")).alias("low"), F.max_by("fall", "Date").alias("latest")
    )
    recovery = F.lead("since").over(series_window(order="since"))
    ended = stretches.select("Ticker", "since", "latest", F.struct("low.*", recovery.alias("recovery_date")).alias("low"))
    deepest = ended.groupBy("Ticker").agg(F.min("low").alias("low"), F.max_by("latest", "since").alias("current_drawdown"))

    def date(field: str, name: str):
        return F.when(F.col("low.fall") < 0, F.col(f"low.{field}")).alias(name)

    dates = [date("peak_date", "peak_date"), date("Date", "trough_date"), date("recovery_date", "recovery_date")]
    return deepest.select("Ticker", F.col("low.fall").alias("max_drawdown"), *dates, "current_drawdown")


def price_revisions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming bars that the stored ones lack ('added') or hold with other values ('revised'), with what differs."""
    values = [c for c in BAR_COLUMNS if c not in KEY]
    stored = existing.select(*KEY, F.struct(*values).alias("_old"))
    both = incoming.join(stored, KEY, "left")
    differs = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in values)))
    added = F.col("_old").isNull()
    changed = F.when(added, F.array().cast("array<string>")).otherwise(differs)
    out = both.select(
        *KEY, F.when(added, "added").otherwise("revised").alias("change"), changed.alias("changed"),
        F.col("_old.Close").alias("old_close"), F.col("Close").alias("new_close"),
    )
    return out.where("change = 'added' or size(changed) > 0")


def signal_backtest(daily: DataFrame, horizons: tuple[int, ...] = (5, 20)) -> DataFrame:
    """For each decision and horizon in bars: the later return, the share of gains and the excess over the index.

    ``daily`` has Ticker, Date, Close, Bench_Close and Buy_Signal. Missing closes are carried forward, as in the
    relative-strength columns; overlapping periods all count.
    """
    w = series_window()
    filled = daily.select(*KEY, "Buy_Signal", carried("Close", w).alias("own"), carried("Bench_Close", w).alias("index"))

    def outcome(h: int):
        own, index = (ratio_change(F.col(c), prev(c, h, w)) for c in ("own", "index"))
        return F.struct(F.lit(h).alias("horizon"), prev("Buy_Signal", h, w).alias("Buy_Signal"), own.alias("ret"), (own - index).alias("excess"))

    later = filled.select(F.array(*map(outcome, horizons)).alias("outcomes")).select(F.inline("outcomes"))
    return later.where("Buy_Signal is not null and ret is not null").groupBy("Buy_Signal", "horizon").agg(
        F.count("*").alias("n"),
        F.avg("ret").alias("mean_return"),
        F.avg((F.col("ret") > 0).cast("double")).alias("win_rate"),
        F.count("excess").alias("n_excess"),
        F.avg("excess").alias("mean_excess"),
    )


def suspension_periods(bars: DataFrame) -> DataFrame:
    """Runs of trading days on which a ticker has no bar although it had one before, and the price change across each.

    Trading days are the days with a bar of any ticker. They are numbered, so that a run shows as a jump between the
    numbers of neighbouring bars; only the calendar, which is bounded, meets in one task. A run that reaches the last
    trading day has no resume_date and no price_change.
    """
    days = bars.select("Date").distinct()
    numbered = days.select("Date", F.row_number().over(Window.orderBy("Date")).alias("_day"))
    calendar = days.select(F.sort_array(F.collect_list("Date"))).scalar()
    one_a_day = bars.groupBy(*KEY).agg(F.max("Close").alias("Close"))
    w = series_window()
    following = [F.lead(c).over(w).alias(name) for c, name in (("Date", "resume_date"), ("Close", "_later"), ("_day", "_next"))]
    rows = join_small(one_a_day, numbered, "Date", "inner").select("Ticker", "Close", "_day", *following).withColumn("_calendar", calendar)
    missed = F.coalesce("_next", F.size("_calendar") + 1) - F.col("_day") - 1
    return rows.withColumn("n_days", missed.cast("bigint")).where("n_days > 0").select(
        "Ticker",
        F.get("_calendar", F.col("_day")).alias("first_day"),
        F.get("_calendar", (F.col("_day") + F.col("n_days") - 1).cast("int")).alias("last_day"),
        "n_days",
        "resume_date",
        ratio_change(F.col("_later"), F.col("Close")).alias("price_change"),
    )
