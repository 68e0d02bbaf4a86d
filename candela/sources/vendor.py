"""Landed vendor quotes -> canonical daily bars and index series.

Vendor files land with every value as text and a landing time. A quote can land
several times (intraday snapshots, late or revised prints); the latest landing
of a (code, trade_day) wins. A code whose rows include a trade_day that is text
but not a valid YYYY-MM-DD date is rejected whole, as the download step fails on
it; a missing (null) trade_day carries no date and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parsing import date_bound, iso_date, plain_number
from candela.plans.sizing import join_small
from candela.schemas import BAR_COLUMNS, INDEX_QUOTE_SCHEMA, VENDOR_SCHEMA, require_columns
from candela.sources.config import vendor_codes

DEFAULT_START = "2019-01-01"

# Vendor text fields -> bar columns.
VENDOR_FIELDS = {
    "Open": "open_px",
    "High": "high_px",
    "Low": "low_px",
    "Close": "close_px",
    "Volume": "volume_lots",
    "Turnover": "amount",
}


def read_landed_quotes(spark: SparkSession, path: str, fmt: str = "parquet", index: bool = False) -> DataFrame:
    """Read landed quote files with the declared all-text schema (plus the landing time)."""
    schema = INDEX_QUOTE_SCHEMA if index else VENDOR_SCHEMA
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def _range_bounds(start, end):
    lo = date_bound(start if start is not None else DEFAULT_START)
    hi = date_bound(end) if end is not None else F.current_date()
    return lo, hi


def normalize_vendor_rows(vendor: DataFrame) -> DataFrame:
    """Row by row: trade_day as a date (null if invalid), prices and volumes as doubles.

    Unreadable numbers ('--', '', 'NaN', '1,024.50'...) become null, never NaN;
    AdjClose equals Close; the vendor extras are dropped.
    """
    require_columns(vendor, ["code", "trade_day", "fetched_at", *VENDOR_FIELDS.values()], "vendor quotes")
    return vendor.select(
        "code",
        iso_date("trade_day").alias("Date"),
        *[plain_number(src).alias(dst) for dst, src in VENDOR_FIELDS.items() if dst in ("Open", "High", "Low", "Close")],
        plain_number("close_px").alias("AdjClose"),
        plain_number("volume_lots").alias("Volume"),
        plain_number("amount").alias("Turnover"),
        "fetched_at",
    )


def codes_with_bad_dates(vendor: DataFrame) -> DataFrame:
    """Codes with at least one trade_day that is text but not a valid YYYY-MM-DD date."""
    bad = F.col("trade_day").isNotNull() & iso_date("trade_day").isNull()
    return vendor.where(bad).select("code").distinct()


def latest_landing(rows: DataFrame, key: list[str], order: str, values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` (ties left open).

    Aggregates map-side first, so many landings of one hot key collapse before
    the shuffle.
    """
    latest = F.max(F.struct(order, *values)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, *[F.col("_latest")[v].alias(v) for v in values])


def select_bar_range(vendor: DataFrame, universe: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """Landed rows of listed, supported tickers with a valid trade_day in [start, end].

    A row belongs to every listed ticker whose vendor code equals its code; repeats are kept.
    """
    lo, hi = _range_bounds(start, end)
    listed = vendor_codes(universe).where(F.col("code").isNotNull())
    day = iso_date("trade_day")
    in_range = vendor.where(day.isNotNull() & (day >= lo) & (day <= hi))
    out = join_small(in_range, listed, "code", "inner")
    return out.select("Ticker", *[c for c in VENDOR_SCHEMA.fieldNames()])


def ingest_vendor_bars(vendor: DataFrame, universe: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """Canonical daily bars of every listed ticker from landed vendor quotes.

    One row per (Ticker, Date): the latest landing of each (code, trade_day) in
    [start, end], mapped to each listed ticker with that code. Codes with an
    unreadable trade_day yield nothing. Re-running gives the same table.
    """
    lo, hi = _range_bounds(start, end)
    text_values = list(VENDOR_FIELDS.values())
    dated = vendor.where(F.col("trade_day").isNotNull())
    latest = latest_landing(dated, ["code", "trade_day"], "fetched_at", text_values)
    typed = latest.select(
        "code",
        iso_date("trade_day").alias("Date"),
        *[plain_number(src).alias(dst) for dst, src in VENDOR_FIELDS.items()],
    )
    typed = typed.where((F.col("Date") >= lo) & (F.col("Date") <= hi))
    good = typed.join(codes_with_bad_dates(vendor), "code", "left_anti")
    listed = vendor_codes(universe).where(F.col("code").isNotNull())
    bars = join_small(good, listed, "code", "inner")
    return bars.withColumn("AdjClose", F.col("Close")).select(*BAR_COLUMNS)


def ingest_rejects(vendor: DataFrame, universe: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    """Listed tickers an ingest run skips: 'unsupported' suffix, or 'failed' (no usable vendor row).

    ``bars`` is the ingest result; by default the ingest with default parameters.
    """
    if bars is None:
        bars = ingest_vendor_bars(vendor, universe)
    listed = vendor_codes(universe)
    produced = bars.select("Ticker").distinct()
    skipped = listed.join(produced, "Ticker", "left_anti")
    reason = F.when(F.col("code").isNull(), F.lit("unsupported")).otherwise(F.lit("failed"))
    return skipped.select("Ticker", reason.alias("reason"))


def ingest_index_series(index_quotes: DataFrame, code: str, name: str, start=DEFAULT_START, end=None) -> DataFrame:
    """A labelled daily close series from landed index quotes.

    One row per trade_day of ``code`` within [start, end], the latest landing
    winning. A trade_day that is text but not a valid date fails the job.
    """
    require_columns(index_quotes, ["code", "trade_day", "close_px", "fetched_at"], "index quotes")
    lo = date_bound(start if start is not None else DEFAULT_START)
    rows = index_quotes.where((F.col("code") == F.lit(code)) & F.col("trade_day").isNotNull())
    parsed = iso_date("trade_day")
    checked = rows.withColumn(
        "Date",
        F.when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable trade_day for index {code}: "), F.col("trade_day"))))
        .otherwise(parsed)
        .cast("date"),
    )
    latest = latest_landing(checked, ["Date"], "fetched_at", ["close_px"])
    cond = F.col("Date") >= lo
    if end is not None:
        cond = cond & (F.col("Date") <= date_bound(end))
    return latest.where(cond).select(
        F.lit(name).alias("Symbol"), "Date", plain_number("close_px").alias("Close")
    )
