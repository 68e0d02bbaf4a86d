"""The daily metrics job: bars -> indicators -> relative strength -> signals -> snapshot.

Plan shape: the panel is deduplicated (map-side first), the small sides (one
index series, the sector lookup, the per-(sector, day) series) are joined by
size-checked broadcast, then one hash exchange on Ticker feeds every window
(three window steps) and, without another shuffle, the grouped exponential
stage; the signals after it are row-wise. Results are taken whole; any date
filter belongs after the computation, since cutting history changes the
exponential and cumulative columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.windows import Layers, prev
from candela.operators.exponential import CROSS_COLUMNS, EMA_COLUMNS, MACD_COLUMNS, add_exponential_averages
from candela.operators.indicators import average_range, window_indicators
from candela.operators.relative import attach_benchmark, attach_sector, relative_strength
from candela.operators.signals import SCORE_WEIGHTS, add_price_signals, add_radar_score, atr_mean, macd_state
from candela.plans.sizing import broadcast_within_bound, measure
from candela.schemas import DAILY_TEMPLATE_COLUMNS, RELATIVE_COLUMNS
from candela.sources.config import benchmark_series, sector_lookup
from candela.sources.prices import distinct_bars, keyed_bars

DEFAULT_BENCHMARK = "MKT300"

# Daily output: the template columns plus the joined comparison series.
DAILY_COLUMNS = DAILY_TEMPLATE_COLUMNS + ["Bench_Close", "Sector", "Sector_Close"]


def calendar_span(bars: DataFrame) -> DataFrame:
    """A row for each calendar day between the first and the last bar: a cheap bound on the trading days."""
    ends = bars.agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    return ends.select(F.explode(F.sequence("first", "last")).alias("Date"))


def with_comparison_series(bars: DataFrame, index_levels: DataFrame | None, sector_map: DataFrame | None,
                          symbol: str | None = DEFAULT_BENCHMARK, panel: DataFrame | None = None) -> DataFrame:
    """Attach Bench_Close, Sector and Sector_Close to distinct bars.

    Without an index table (or symbol) Bench_Close is null; without a sector map
    Sector and Sector_Close are null. ``panel`` (the bars before deduplication,
    by default the bars) is only scanned for its first and last date.
    """
    bench = benchmark_series(index_levels, symbol) if symbol else None
    if sector_map is None:
        return attach_sector(attach_benchmark(bars, bench), None, None)
    sectors = sector_lookup(sector_map)
    # Size checks in one job: the lookup, its distinct sectors, the calendar days and the index series.
    sides = {
        "sectors": sectors,
        "labels": sectors.select("Sector").distinct(),
        "days": calendar_span(panel if panel is not None else bars),
    }
    if bench is not None:
        sides["bench"] = bench
    rows = measure(**sides)
    sectors = broadcast_within_bound(sectors, rows["sectors"])
    with_sector = bars.join(sectors.select("Ticker", "Sector"), "Ticker", "left")
    # The series is read off the same joined bars as the main branch; one row per (sector, day) at most.
    series = (
        with_sector.where(F.col("Sector").isNotNull())
        .groupBy("Sector", "Date")
        .agg(F.avg("Close").alias("Sector_Close"))
    )
    series = broadcast_within_bound(series, rows["labels"] * rows["days"])
    if bench is not None:
        bench = broadcast_within_bound(bench, rows["bench"])
        out = with_sector.join(bench.select("Date", "Bench_Close"), "Date", "left")
    else:
        out = attach_benchmark(with_sector, None)
    return out.join(series, ["Sector", "Date"], "left")


def compute_daily(bars: DataFrame, relative: bool = True, columns: list[str] = DAILY_COLUMNS) -> DataFrame:
    """The wanted columns over distinct bars with comparison series attached (and perhaps some more).

    Order matters for the plan: every window runs first on one Ticker partitioning, and the signals follow from it.
    The grouped exponential stage comes last, reuses that partitioning, gets only the columns that are still needed,
    and is left out when nothing wanted depends on it. Besides the daily columns there are ``Last_Bar`` (is it the
    ticker's latest?) and ``previous_signal`` (the decision one bar before), which need no further shuffle here.
    """
    wanted = set(columns)
    L = Layers()
    window_indicators(L)
    atr_mean(L, after=average_range(L))
    if relative:
        relative_strength(L)
    if "Last_Bar" in wanted:
        L.put(0, "Last_Bar", F.lead("Date").over(L.window).isNull())
    out = L.apply(bars)
    if not relative:
        out = out.withColumns({c: F.lit(None).cast("double") for c in RELATIVE_COLUMNS})
    out = add_price_signals(out)
    if "previous_signal" in wanted:
        out = out.withColumn("previous_signal", prev("Buy_Signal", 1, L.window))

    ema, crosses, score = bool(wanted & set(EMA_COLUMNS)), bool(wanted & set(CROSS_COLUMNS)), "Radar_Score" in wanted
    macd = crosses or score or bool(wanted & {*MACD_COLUMNS, "MACD_AboveZero"})
    if not (ema or macd):
        return out
    needed = wanted | {"Ticker", "Date", "Close"} | (set(SCORE_WEIGHTS) if score else set())
    out = add_exponential_averages(out.select(*(c for c in out.columns if c in needed)), ema, macd, crosses)
    if macd:
        out = out.withColumns(macd_state())
    return add_radar_score(out) if score else out


def daily_metrics(prices: DataFrame, index_levels: DataFrame | None = None, sector_map: DataFrame | None = None,
                  symbol: str | None = DEFAULT_BENCHMARK, columns: list[str] = DAILY_COLUMNS, unique: bool = False) -> DataFrame:
    """The daily table: one row per distinct bar with all 68 columns, or only the wanted ones.

    Without an index table both relative columns are null (the sector one too),
    so every bar is AVOID. ``unique`` says that no (Ticker, Date) repeats, so that whole rows need not be shuffled to
    drop copies.
    """
    bars = keyed_bars(prices) if unique else distinct_bars(prices)
    with_refs = with_comparison_series(bars, index_levels, sector_map if index_levels is not None else None, symbol, prices)
    relative = index_levels is not None and bool(symbol)
    daily = compute_daily(with_refs, relative, columns)
    if relative and sector_map is None and "RelToSector20D" in columns:
        daily = daily.withColumn("RelToSector20D", F.lit(None).cast("double"))
    return daily.select(*columns)


def daily_template(daily: DataFrame) -> DataFrame:
    """The 65-column daily export, in template order."""
    return daily.select(*DAILY_TEMPLATE_COLUMNS)


def run_daily_job(spark, prices: DataFrame, index_levels: DataFrame | None, sector_map: DataFrame | None,
                  universe: DataFrame | None, out_root: str, symbol: str | None = DEFAULT_BENCHMARK) -> dict:
    """The scheduled run: validate, write the daily table, then derive the snapshot and watchlist from it.

    Fails when distinct bars share a (Ticker, Date), since their order (and so
    every window over them) would be undefined. The snapshot is computed from
    the written daily table, which also cuts the lineage. Each output is a new
    committed snapshot under ``out_root`` (``daily``, ``snapshot``,
    ``watchlist``); returns their numbers.
    """
    from candela.operators.quality import require_unique_keys
    from candela.operators.snapshot import latest_snapshot, watchlist
    from candela.sources import sinks

    unique = require_unique_keys(keyed_bars(prices))
    root = out_root.rstrip("/")
    written = {"daily": sinks.write_versioned(daily_metrics(prices, index_levels, sector_map, symbol, unique=unique), f"{root}/daily")}
    daily = sinks.read_versioned(spark, f"{root}/daily")
    snapshot = latest_snapshot(daily)
    written["snapshot"] = sinks.write_versioned(snapshot, f"{root}/snapshot")
    if universe is not None:
        snap = sinks.read_versioned(spark, f"{root}/snapshot")
        written["watchlist"] = sinks.write_csv_export(watchlist(snap, universe), f"{root}/watchlist", single_file=True)
    return written
