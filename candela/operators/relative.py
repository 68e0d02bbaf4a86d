"""Relative strength: each bar against a market index and against its sector.

Both excess returns are taken along the ticker's own bars, so a date missing
from the index or the sector series carries that series' last close forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.windows import Layers, carried, prev, ratio_change
from candela.plans.sizing import checked_broadcast, join_small


def sector_index(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Equal-weight average-price series: mean Close of a sector's members with a bar that day.

    ``sectors`` has one row per Ticker (see ``sector_lookup``); unmapped tickers are
    left out. The aggregation combines map-side, so a large sector costs one
    partial row per (sector, day) and partition.
    """
    side, _ = checked_broadcast(sectors.select("Ticker", "Sector"))
    mapped = bars.select("Ticker", "Date", "Close").join(side, "Ticker", "inner")
    return (
        mapped.where(F.col("Sector").isNotNull())
        .groupBy("Sector", "Date")
        .agg(F.avg("Close").alias("Sector_Close"))
    )


def attach_benchmark(bars: DataFrame, benchmark: DataFrame | None) -> DataFrame:
    """Bench_Close: the index close on the bar's Date (one row per Date), else null."""
    if benchmark is None:
        return bars.withColumn("Bench_Close", F.lit(None).cast("double"))
    return join_small(bars, benchmark.select("Date", "Bench_Close"), "Date", "left")


def attach_sector(bars: DataFrame, sectors: DataFrame | None, series: DataFrame | None) -> DataFrame:
    """Sector (null when unmapped) and Sector_Close for the bar's (Sector, Date).

    ``sectors`` and ``series`` are joined as given: pass them through
    ``checked_broadcast`` or ``broadcast_within_bound`` to broadcast them.
    """
    if sectors is None:
        return bars.withColumns({"Sector": F.lit(None).cast("string"), "Sector_Close": F.lit(None).cast("double")})
    out = bars.join(sectors.select("Ticker", "Sector"), "Ticker", "left")
    return out.join(series, ["Sector", "Date"], "left")


def relative_strength(L: Layers, k: int = 20, refs: dict | None = None) -> None:
    """RelToBenchmark20D from Bench_Close and RelToSector20D from Sector_Close."""
    refs = refs if refs is not None else {"RelToBenchmark": "Bench_Close", "RelToSector": "Sector_Close"}
    w = L.window
    own_f = F.col(L.put(0, "_close_f", carried("Close", w), temp=True))
    own = ratio_change(own_f, prev(own_f, k, w))
    for name, c in refs.items():
        f = F.col(L.put(0, f"_f_{c}", carried(c, w), temp=True))
        L.put(1, f"{name}{k}D", own - ratio_change(f, prev(f, k, w)))


def add_relative_strength(df: DataFrame, k: int = 20) -> DataFrame:
    """RelToBenchmark20D / RelToSector20D for whichever of Bench_Close / Sector_Close is present."""
    refs = {name: c for name, c in {"RelToBenchmark": "Bench_Close", "RelToSector": "Sector_Close"}.items() if c in df.columns}
    L = Layers()
    relative_strength(L, k, refs)
    return L.apply(df)
