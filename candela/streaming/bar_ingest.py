"""Continuous ingest of landed vendor quote files into the canonical bar table.

Landed files are read as a stream with the declared all-text schema. Each
micro-batch appends its own latest landings by (code, trade_day); readers take
the latest ``fetched_at`` of all batches, so late and revised prints replace
earlier ones. Rows whose trade_day is text but not a valid date go to a quarantine
table, and their code yields no bars. The canonical bar table is derived from
the two tables exactly as the batch ingest derives it from the landed files.

Every batch writes folder number ``batch_id + 1`` of each table (see
``candela.sources.sinks``), so its cost follows its own size. From time to time all batches so far are merged into one
folder, which readers then take in their place. A batch that is replayed after a failure finds its
folder already committed and skips it, so with the stream's checkpoint a
restarted run loses and doubles nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parsing import date_bound, iso_date, plain_number
from candela.plans.sizing import join_small
from candela.schemas import BAR_COLUMNS, VENDOR_SCHEMA
from candela.sources import sinks
from candela.sources.config import vendor_codes
from candela.sources.vendor import DEFAULT_START, VENDOR_FIELDS

LANDING_VALUES = list(VENDOR_FIELDS.values())
LANDING_COLUMNS = ["code", "trade_day", *LANDING_VALUES, "fetched_at"]
QUARANTINE_COLUMNS = ["code", "trade_day", "fetched_at"]
#: Batches are merged when their number is a multiple of this.
MERGE_EVERY = 50


def landed_stream(spark: SparkSession, path: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Landed quote files under ``path`` as a stream, in landing (file) order."""
    reader = spark.readStream.schema(VENDOR_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landed_files(root: str) -> str:
    """The landed quotes below ``root``, a single file or a folder of part files, as a path that a stream can watch."""
    return f"{root}/vendor_bars.parque[t]"


def latest_landings(rows: DataFrame) -> DataFrame:
    """Per (code, trade_day), the latest landing."""
    latest = F.max(F.struct("fetched_at", *LANDING_VALUES)).alias("latest")
    return rows.where(F.col("trade_day").isNotNull()).groupBy("code", "trade_day").agg(latest).select("code", "trade_day", "latest.*").select(*LANDING_COLUMNS)


def unreadable_days(batch: DataFrame) -> DataFrame:
    """Rows whose trade_day is text but not a valid YYYY-MM-DD date."""
    return batch.where(F.col("trade_day").isNotNull() & iso_date("trade_day").isNull()).select(*QUARANTINE_COLUMNS)


def bars_from_landings(landings: DataFrame, quarantine: DataFrame | None, universe: DataFrame,
                       start=DEFAULT_START, end=None) -> DataFrame:
    """Canonical bars of listed tickers from the landing table, quarantined codes left out."""
    lo = date_bound(start)
    hi = date_bound(end) if end is not None else F.current_date()
    typed = landings.select(
        "code", iso_date("trade_day").alias("Date"), *[plain_number(src).alias(dst) for dst, src in VENDOR_FIELDS.items()]
    ).where((F.col("Date") >= lo) & (F.col("Date") <= hi))
    if quarantine is not None:
        typed = typed.join(quarantine.select("code").distinct(), "code", "left_anti")
    listed = vendor_codes(universe).where(F.col("code").isNotNull())
    return join_small(typed, listed, "code", "inner").withColumn("AdjClose", F.col("Close")).select(*BAR_COLUMNS)


class BarIngestStream:
    """Tables and batch logic of one continuous ingest, rooted at ``root``.

    ``root`` holds ``landings``, ``quarantine``, their merged forms and ``checkpoint``; pass the
    same root to resume a stopped run.
    """

    def __init__(self, root: str, merge_every: int = MERGE_EVERY):
        self.root = root.rstrip("/")
        self.landings = f"{self.root}/landings"
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"
        self.merge_every = merge_every

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if not any(v == version for v, _ in sinks.committed_versions(spark, self.landings)):
            sinks.write_versioned(unreadable_days(batch).dropDuplicates(), self.quarantine, version=version)
            sinks.write_versioned(latest_landings(batch), self.landings, version=version)
        if version % self.merge_every == 0:
            for table, condensed in ((self.quarantine, DataFrame.dropDuplicates), (self.landings, latest_landings)):
                if (sinks.current_version(spark, f"{table}-merged") or (0,))[0] < version:
                    sinks.write_versioned(condensed(self.stored(spark, table)), f"{table}-merged", version=version)

    def stored(self, spark: SparkSession, table: str) -> DataFrame | None:
        """All rows of a table: the newest merged folder and the batches after it. None when there is no batch."""
        upto, merged = sinks.current_version(spark, f"{table}-merged") or (0, None)
        later = {v: path for v, path in sinks.committed_versions(spark, table) if v > upto}
        paths = [*([merged] if merged else []), *later.values()]
        return spark.read.parquet(*paths) if paths else None

    def run(self, stream: DataFrame, available_now: bool = True):
        """Process what has landed (``available_now``) or keep running; returns the query.

        Fails when the tables hold batches but the stream's checkpoint is gone: batch numbers would start again and new
        batches pass for old ones.
        """
        if sinks.committed_versions(stream.sparkSession, self.landings) and not sinks.exists(stream.sparkSession, self.checkpoint):
            raise RuntimeError(f"{self.landings} holds batches, but the checkpoint {self.checkpoint} is missing")
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def bars(self, spark: SparkSession, universe: DataFrame, start=DEFAULT_START, end=None, codes: DataFrame | None = None) -> DataFrame | None:
        """The current canonical bar table, or only the bars of the given vendor ``codes``.

        Landings of other codes are dropped as they are read, before the latest ones are found.
        """
        landings = self.stored(spark, self.landings)
        if landings is None:
            return None
        if codes is not None:
            landings = join_small(landings, codes.select("code").distinct(), "code", "left_semi")
        return bars_from_landings(latest_landings(landings), self.stored(spark, self.quarantine), universe, start, end)
