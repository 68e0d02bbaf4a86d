"""Data-quality checks on the bar panel and the index table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schemas import BAR_COLUMNS, require_columns


def price_key_check(prices: DataFrame) -> DataFrame:
    """(Ticker, Date) keys with more than one row: n_rows rows, n_distinct distinct rows.

    Distinct rows compare NaN equal to NaN and null equal to null. Copies are
    counted map-side first, so a large group of copies is cheap.
    """
    require_columns(prices, BAR_COLUMNS, "price table")
    copies = prices.select(*BAR_COLUMNS).groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("Ticker", "Date")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def require_unique_keys(bars: DataFrame, key=("Ticker", "Date")) -> bool:
    """Raise when distinct rows share a key (the daily job's validation); return whether every key has a single row.

    Only the keys are shuffled to count their rows. Whole rows are compared only when some key repeats.
    """
    most = bars.groupBy(*key).count().agg(F.max("count")).first()[0]
    if most is None or most == 1:
        return True
    conflicts = bars.dropDuplicates().groupBy(*key).count().where(F.col("count") > 1)
    sample = conflicts.limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in key)) for r in sample)
        raise ValueError(f"distinct rows share a key {tuple(key)}: {shown}")
    return False


def index_coverage_gaps(prices: DataFrame, index_levels: DataFrame) -> DataFrame:
    """Trading days of the bar panel on which an index series has no usable close.

    Days come from the panel (with their distinct ticker count); series come
    from the index table. A day's present series are gathered per day (at most
    one entry per series), and the missing ones are the full series set minus
    those; the series set is a one-row scalar subquery, not a join.
    """
    days = prices.groupBy("Date").agg(F.countDistinct("Ticker").alias("n_tickers"))
    usable = index_levels.where(F.col("Close").isNotNull() & ~F.isnan("Close"))
    present = usable.groupBy("Date").agg(F.collect_set("Symbol").alias("_present"))
    every = index_levels.select(F.collect_set("Symbol")).scalar()
    missing = F.array_except(every, F.coalesce(F.col("_present"), F.array().cast("array<string>")))
    return (
        days.join(present, "Date", "left")
        .select("Date", "n_tickers", F.explode(missing).alias("Symbol"))
        .select("Symbol", "Date", "n_tickers")
    )


def stale_tickers(bars: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed tickers whose latest bar is older than the newest trading day of the bar table, or that have no bar.

    Trading days are the distinct Dates of the table, ranked newest first (one
    ordered list of calendar days, bounded by the trading calendar); a ticker's
    lag is the rank of its latest Date minus one, found by an equi-join on that
    Date, so tickers are never paired with days. A ticker without bars has missed
    every trading day and has a null last_date.
    """
    days = bars.where(F.col("Date").isNotNull()).select("Date").distinct()
    ranked = days.select("Date", (F.row_number().over(Window.orderBy(F.col("Date").desc())) - 1).alias("missing_days"))
    newest = days.select(F.max("Date")).scalar()
    latest = bars.where(F.col("Ticker").isNotNull()).groupBy("Ticker").agg(F.max("Date").alias("Date"))
    missed = F.coalesce("missing_days", days.select(F.count("*")).scalar())
    out = listed.select("Ticker").distinct().join(latest.join(ranked, "Date"), "Ticker", "left")
    out = out.withColumn("missing_days", missed).where(F.col("missing_days") > 0)
    return out.select(
        "Ticker", F.col("Date").alias("last_date"), newest.alias("feed_last_date"),
        F.col("missing_days").cast("int").alias("missing_days"),
    )
