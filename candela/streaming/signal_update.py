"""Indicators, signals and the snapshot kept current as vendor bars stream in.

Each micro-batch is merged into the canonical bar table (see ``bar_ingest``).
Then only the tickers the batch touched are recomputed, together with the
other members of their sectors, because a ticker's bars move its sector's
average-price series. Their whole history is used, since the exponential and
cumulative columns depend on it; landings of all other tickers are dropped as they are read. Their snapshot rows replace the old ones in
the snapshot table, one committed snapshot per batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.plans.daily import DEFAULT_BENCHMARK, daily_metrics
from candela.schemas import SNAPSHOT_COLUMNS
from candela.sources import sinks
from candela.sources.config import sector_lookup, vendor_codes
from candela.streaming.bar_ingest import BarIngestStream


class SignalUpdateStream(BarIngestStream):
    """Continuous bar ingest plus a per-ticker snapshot table under ``root``/snapshot."""

    def __init__(self, root: str, universe: DataFrame, index_levels: DataFrame | None,
                 sector_map: DataFrame | None, symbol: str = DEFAULT_BENCHMARK):
        super().__init__(root)
        self.snapshot = f"{self.root}/snapshot"
        self.universe = universe
        self.index_levels = index_levels
        self.sector_map = sector_map
        self.symbol = symbol

    def affected_tickers(self, batch: DataFrame) -> DataFrame:
        """Listed tickers whose code appears in the batch, plus their sector peers."""
        touched = vendor_codes(self.universe).join(batch.select("code").distinct(), "code", "left_semi").select("Ticker")
        if self.sector_map is None:
            return touched
        sectors = sector_lookup(self.sector_map)
        touched_sectors = sectors.join(touched, "Ticker", "left_semi").where(F.col("Sector").isNotNull()).select("Sector")
        peers = sectors.join(touched_sectors.distinct(), "Sector", "left_semi").select("Ticker")
        return touched.unionByName(peers).distinct()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        super().process_batch(batch, batch_id)
        if any(v == version for v, _ in sinks.committed_versions(spark, self.snapshot)):
            return
        scope = self.affected_tickers(batch)
        codes = vendor_codes(self.universe).join(scope, "Ticker", "left_semi").select("code").where("code is not null")
        # Kept for this batch: the daily table reads the bars three times, and deriving them takes all their landings.
        bars = self.bars(spark, self.universe, codes=codes).persist(StorageLevel.DISK_ONLY)
        try:
            daily = daily_metrics(bars, self.index_levels, self.sector_map, self.symbol, [*SNAPSHOT_COLUMNS, "Last_Bar"], unique=True)
            fresh = daily.where("Last_Bar").select(*SNAPSHOT_COLUMNS)
            current = sinks.read_versioned(spark, self.snapshot)
            updated = fresh if current is None else current.join(scope, "Ticker", "left_anti").unionByName(fresh)
            sinks.write_versioned(updated, self.snapshot, version=version)
        finally:
            bars.unpersist()

    def current_snapshot(self, spark: SparkSession) -> DataFrame | None:
        return sinks.read_versioned(spark, self.snapshot)
