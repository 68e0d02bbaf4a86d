"""Ingest jobs: vendor quotes -> bar table, index quotes -> benchmark table, bar upserts.

Each job writes a new snapshot of its table (see ``candela.sources.sinks``), so a
run replaces the previous table for readers only once it has fully committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import history, screener as scr
from candela.operators.indicators import add_rsi
from candela.schemas import BAR_COLUMNS, SCREENER_TEXT_COLUMNS
from candela.session import ensure_checkpoint_dir
from candela.sources import csv_file, sinks, vendor
from candela.sources.screener import screener_scan

KEY = ["Ticker", "Date"]


def require_unique(df: DataFrame, key=KEY, what: str = "rows") -> None:
    """Fail when two rows of ``df`` share a key."""
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r[k] for k in key)) for r in dupes)
        raise ValueError(f"{what} repeat the key {tuple(key)}: {shown}")


def merge_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows replace existing ones with the same (Ticker, Date); other rows are kept.

    Applying the same incoming rows twice gives the same table, and no key is lost.
    """
    kept = existing.join(incoming.select(*KEY), KEY, "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(incoming.select(*BAR_COLUMNS))


def run_vendor_ingest(spark: SparkSession, quotes: DataFrame, universe: DataFrame, bars_root: str,
                      rejects_root: str, start=vendor.DEFAULT_START, end=None) -> dict:
    """Ingest landed quotes into a new bar-table snapshot, quarantining rejected tickers.

    Fails when no ticker yields a bar. Returns the snapshot numbers written.
    """
    # Checkpointed, so that looking for a first row and writing do not compute the ingest twice.
    ensure_checkpoint_dir(spark)
    bars = vendor.ingest_vendor_bars(quotes, universe, start, end).checkpoint()
    if bars.isEmpty():
        raise RuntimeError("ingest produced no bars for any listed ticker")
    bars_version = sinks.write_versioned(bars, bars_root)
    written = sinks.read_versioned(spark, bars_root)
    rejects = vendor.ingest_rejects(quotes, universe, written)
    rejects_version = sinks.write_versioned(rejects, rejects_root)
    return {"bars": bars_version, "rejects": rejects_version}


def run_index_ingest(quotes: DataFrame, code: str, name: str, series_root: str,
                     start=vendor.DEFAULT_START, end=None) -> int:
    """Write a new snapshot of one labelled index series; an unreadable trade_day fails the run."""
    return sinks.write_versioned(vendor.ingest_index_series(quotes, code, name, start, end), series_root)


def run_price_upsert(spark: SparkSession, panel_root: str, incoming: DataFrame, first: DataFrame | None = None) -> int:
    """Merge incoming bars into the current panel snapshot and commit the result as the next one.

    Where ``panel_root`` has no snapshot yet, the bars of ``first`` stand for it.
    The incoming keys are validated first; an interrupted run leaves the old
    snapshot current.
    """
    require_unique(incoming, KEY, "incoming bars")
    current = sinks.read_versioned(spark, panel_root)
    current = first if current is None else current
    merged = incoming.select(*BAR_COLUMNS) if current is None else merge_bars(current, incoming)
    return sinks.write_versioned(merged, panel_root)


def run_screener_refresh(export: DataFrame, bars: DataFrame, out_root: str) -> None:
    """Bring the screener export up to date from distinct bars: the table ``rows`` and the file ``screener.csv``.

    The file is written from the finished table and has the columns of the export, so the screener can read it.
    """
    spark = export.sparkSession
    fresh = scr.refreshed(screener_scan(export), add_rsi(bars.select("Ticker", "Date", "Close")), history.max_drawdown(bars))
    fresh.write.parquet(f"{out_root}/rows")
    csv_file.write_csv_file(spark.read.parquet(f"{out_root}/rows"), f"{out_root}/screener.csv", "line_no", SCREENER_TEXT_COLUMNS)
