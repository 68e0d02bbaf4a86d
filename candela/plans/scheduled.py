"""The scheduled run: landed vendor files -> bars, index series, daily table, snapshot and watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans.daily import run_daily_job
from candela.plans.ingest import run_index_ingest, run_vendor_ingest
from candela.sources import sinks


def run_from_landed_files(spark: SparkSession, vendor_bars: DataFrame, universe: DataFrame, index_quotes: DataFrame,
                          sector_map: DataFrame | None, out_root: str, code: str, name: str) -> dict:
    """Write the tables ``bars``, ``rejects``, ``index``, ``daily``, ``snapshot`` and ``watchlist`` under ``out_root``.

    Each step reads what the one before has written. Tickers that the ingest skips are listed in ``rejects`` with the
    reason; the run fails when no ticker yields a bar. Returns the snapshot numbers written.
    """
    written = run_vendor_ingest(spark, vendor_bars, universe, f"{out_root}/bars", f"{out_root}/rejects")
    written["index"] = run_index_ingest(index_quotes, code, name, f"{out_root}/index")
    bars, index = (sinks.read_versioned(spark, f"{out_root}/{t}") for t in ("bars", "index"))
    return written | run_daily_job(spark, bars, index, sector_map, universe, out_root, name)
