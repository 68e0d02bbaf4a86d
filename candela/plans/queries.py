"""Ready-made jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the stored tables (``prices``, ``index_levels``,
``sector_map``, ``universe``, ``vendor_bars``, ``index_quotes``, ``screener``)
as Parquet. Every job reads whole tables; parameters default to the values a
daily run uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators import history, quality, screener as scr, signals as sig, volume_flow
from candela.operators import patterns, peers, portfolio, turning_points
from candela.operators.adjusted import adjusted_closes as adjust_closes
from candela.operators.directional import directional_movement as add_directional_movement
from candela.operators.exponential import EMA_COLUMNS, MACD_COLUMNS, add_exponential_averages
from candela.operators.relative import add_relative_strength, attach_benchmark
from candela.operators.relative import sector_index as build_sector_index
from candela.operators.snapshot import watchlist
from candela.plans import ingest
from candela.plans.daily import DAILY_COLUMNS, DEFAULT_BENCHMARK, daily_metrics, daily_template, with_comparison_series
from candela.schemas import SIGNAL_COLUMNS, SNAPSHOT_COLUMNS, WATCHLIST_COLUMNS
from candela.sources import config, csv_file, sinks, vendor
from candela.sources.prices import conform_prices, distinct_bars
from candela.sources.screener import screener_scan as scan_screener
from candela.sources.tables import new_table_folder, read_optional_table, read_table

KEY = ["Ticker", "Date"]


# ---- inputs -------------------------------------------------------------------------------

def _prices(spark: SparkSession, root: str) -> DataFrame:
    return conform_prices(read_table(spark, root, "prices"))


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return distinct_bars(_prices(spark, root))


def _unambiguous_bars(spark: SparkSession, root: str) -> DataFrame:
    """The distinct bars of tickers that have one a day at most."""
    bars = _bars(spark, root)
    return bars.join(quality.price_key_check(bars).select("Ticker"), "Ticker", "left_anti")


def _ticker_count(spark: SparkSession, root: str) -> int:
    """About how many tickers the stored bars have."""
    return _prices(spark, root).agg(F.approx_count_distinct("Ticker")).first()[0]


def _daily(spark: SparkSession, root: str, columns: list[str] = DAILY_COLUMNS, symbol: str = DEFAULT_BENCHMARK) -> DataFrame:
    return daily_metrics(
        _prices(spark, root),
        read_optional_table(spark, root, "index_levels"),
        read_optional_table(spark, root, "sector_map"),
        symbol,
        columns,
    )


def _latest(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The wanted columns of each ticker's latest bar."""
    return _daily(spark, root, [*columns, "Last_Bar"]).where("Last_Bar").select(*columns)


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_screener(read_table(spark, root, "screener"))


# ---- scans and config ---------------------------------------------------------------------

def price_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar panel with its declared schema, NaN read as null, repeats kept."""
    return _prices(spark, root)


def benchmark_series(spark: SparkSession, root: str, symbol: str = DEFAULT_BENCHMARK) -> DataFrame:
    """One index series as (Date, Bench_Close); empty when there is no index table."""
    series = config.benchmark_series(read_optional_table(spark, root, "index_levels"), symbol)
    if series is None:
        return spark.createDataFrame([], "Date date, Bench_Close double")
    return series


def sector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One sector per ticker from the sector map, the last line winning."""
    return config.sector_lookup(read_table(spark, root, "sector_map"))


def universe_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null tickers of the ticker list."""
    return config.universe_tickers(read_table(spark, root, "universe"))


def sector_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tickers the sector map assigns to two or more sectors."""
    return config.sector_map_conflicts(read_table(spark, root, "sector_map"))


def price_key_check(spark: SparkSession, root: str) -> DataFrame:
    """(Ticker, Date) keys of the panel with more than one row."""
    return quality.price_key_check(read_table(spark, root, "prices"))


def index_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days with bars on which an index series has no usable close."""
    return quality.index_coverage_gaps(read_table(spark, root, "prices"), read_table(spark, root, "index_levels"))


def stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers whose latest ingested bar lags the newest trading day of the vendor feed, or that have none."""
    return quality.stale_tickers(vendor_bar_ingest(spark, root), config.vendor_codes(read_table(spark, root, "universe")).where("code is not null"))


# ---- ingest -------------------------------------------------------------------------------

def vendor_code(spark: SparkSession, root: str) -> DataFrame:
    """Each listed ticker with its vendor code, null when unsupported."""
    return config.vendor_codes(read_table(spark, root, "universe"))


def bar_date_range(spark: SparkSession, root: str, start="2021-01-01", end="20211231") -> DataFrame:
    """Landed vendor rows of listed tickers within a date range."""
    return vendor.select_bar_range(read_table(spark, root, "vendor_bars"), read_table(spark, root, "universe"), start, end)


def vendor_bar_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Raw vendor rows renamed and typed, row by row."""
    return vendor.normalize_vendor_rows(read_table(spark, root, "vendor_bars"))


def vendor_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Canonical daily bars of every listed ticker: written from the landed vendor quotes to a fresh table and read back.

    Rejected tickers are written beside them with the reason; fails when no ticker yields a bar.
    """
    out = new_table_folder(spark, "bar-ingest")
    quotes, universe = read_table(spark, root, "vendor_bars"), read_table(spark, root, "universe")
    ingest.run_vendor_ingest(spark, quotes, universe, f"{out}/bars", f"{out}/rejects")
    return sinks.read_versioned(spark, f"{out}/bars")


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers the ingest skips, with the reason."""
    return vendor.ingest_rejects(read_table(spark, root, "vendor_bars"), read_table(spark, root, "universe"))


def index_series_ingest(spark: SparkSession, root: str, code: str = "399952", name: str = "MKT500") -> DataFrame:
    """A labelled daily close series: written from the landed index quotes to a fresh table and read back."""
    out = new_table_folder(spark, "index-ingest")
    ingest.run_index_ingest(read_table(spark, root, "index_quotes"), code, name, out)
    return sinks.read_versioned(spark, out)


def price_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel with the freshly ingested vendor bars merged in by (Ticker, Date), as a new table."""
    out = new_table_folder(spark, "panel")
    ingest.run_price_upsert(spark, out, vendor_bar_ingest(spark, root), first=_bars(spark, root))
    return sinks.read_versioned(spark, out)


# ---- indicators ---------------------------------------------------------------------------

def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_moving_averages(_bars(spark, root)).select(*KEY, "MA20", "MA50", "MA200")


def exponential_averages(spark: SparkSession, root: str) -> DataFrame:
    out = add_exponential_averages(_bars(spark, root).select(*KEY, "Close"), ema=True, macd=False)
    return out.select(*KEY, *EMA_COLUMNS)


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    out = ind.add_bollinger_bands(_bars(spark, root))
    return out.select(*KEY, "BB_Middle", "BB_Upper", "BB_Lower", "BB_Width", "BB_PctB")


def ichimoku_cloud(spark: SparkSession, root: str) -> DataFrame:
    out = ind.add_ichimoku(_bars(spark, root))
    return out.select(
        *KEY, "Ichimoku_Tenkan", "Ichimoku_Kijun", "Ichimoku_SenkouA", "Ichimoku_SenkouB", "Ichimoku_Chikou"
    )


def rsi14(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_rsi(_bars(spark, root)).select(*KEY, "RSI14")


def stochastic_oscillator(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_stochastic(_bars(spark, root)).select(*KEY, "Stoch_K", "Stoch_D")


def macd(spark: SparkSession, root: str) -> DataFrame:
    out = add_exponential_averages(_bars(spark, root).select(*KEY, "Close"), ema=False, macd=True)
    return out.select(*KEY, *MACD_COLUMNS)


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_period_returns(_bars(spark, root)).select(*KEY, "Ret1D", "Ret5D", "Ret20D", "ROC_20")


def historical_volatility(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_historical_volatility(_bars(spark, root)).select(*KEY, "HV20")


def cumulative_vwap(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_vwap(_bars(spark, root)).select(*KEY, "VWAP")


def opening_gap(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_opening_gap(_bars(spark, root)).select(*KEY, "Gap_Pct")


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_volume_ratio(_bars(spark, root)).select(*KEY, "AvgVol20", "VolumeRatio20")


def average_range(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_average_range(_bars(spark, root)).select(*KEY, "ATR14")


def on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    """The running on-balance volume, which the daily table leaves empty."""
    return volume_flow.on_balance_volume(_bars(spark, root))


def chaikin_money_flow(spark: SparkSession, root: str) -> DataFrame:
    """The 20-bar money flow, which the daily table leaves empty."""
    return volume_flow.chaikin_money_flow(_bars(spark, root))


def directional_movement(spark: SparkSession, root: str) -> DataFrame:
    """The 14-bar directional indicators and their index, which the daily table leaves empty."""
    return add_directional_movement(_bars(spark, root))


# ---- history ------------------------------------------------------------------------------

def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """The daily bars condensed to weekly ones."""
    return history.weekly_bars(_bars(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's deepest fall from a previous high, with its dates."""
    return history.max_drawdown(_bars(spark, root))


def suspension_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a share didn't trade while the market did."""
    return history.suspension_periods(_bars(spark, root))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars that the landed vendor quotes would add or revise."""
    return history.price_revisions(_bars(spark, root), vendor_bar_ingest(spark, root))


def signal_backtest(spark: SparkSession, root: str, horizons: tuple[int, ...] = (5, 20)) -> DataFrame:
    """How shares did after BUY, WATCH and AVOID decisions."""
    return history.signal_backtest(_daily(spark, root, [*KEY, "Close", "Bench_Close", "Buy_Signal"]), horizons)


def signal_portfolio(spark: SparkSession, root: str, symbol: str = DEFAULT_BENCHMARK) -> DataFrame:
    """A portfolio that holds all shares rated BUY in equal parts, day by day, next to the index."""
    daily = _daily(spark, root, [*KEY, "Ret1D", "Buy_Signal", "previous_signal"], symbol)
    return portfolio.signal_portfolio(daily, config.benchmark_series(read_optional_table(spark, root, "index_levels"), symbol))


def adjusted_closes(spark: SparkSession, root: str) -> DataFrame:
    """Closes adjusted for dividends and splits by the vendor's own daily changes."""
    return adjust_closes(read_table(spark, root, "vendor_bars"), read_table(spark, root, "universe"))


def rsi_divergence(spark: SparkSession, root: str, span: int = 5) -> DataFrame:
    """Highs and lows at which the RSI doesn't follow the price."""
    return turning_points.rsi_divergence(ind.add_rsi(_bars(spark, root)), span)


def correlated_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every share and year, the shares whose daily returns moved most closely with its own."""
    returns = ind.add_period_returns(_unambiguous_bars(spark, root), periods=(1,))
    return peers.correlated_peers(returns, _ticker_count(spark, root), k)


def similar_patterns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The past price patterns most like each share's last 20 bars, and what followed them."""
    return patterns.similar_patterns(_unambiguous_bars(spark, root), _ticker_count(spark, root), k)


# ---- relative strength --------------------------------------------------------------------

def benchmark_relative_strength(spark: SparkSession, root: str, symbol: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each bar's 20-bar return over the index, along the ticker's own bars."""
    index_levels = read_optional_table(spark, root, "index_levels")
    bars = _bars(spark, root)
    if index_levels is None:
        return bars.select(*KEY, *[F.lit(None).cast("double").alias(c) for c in ("Bench_Close", "RelToBenchmark20D")])
    out = add_relative_strength(attach_benchmark(bars, config.benchmark_series(index_levels, symbol)))
    return out.select(*KEY, "Bench_Close", "RelToBenchmark20D")


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight average-price series per sector and trading day."""
    return build_sector_index(_bars(spark, root), config.sector_lookup(read_table(spark, root, "sector_map")))


def sector_relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's 20-bar return over its sector's average-price series."""
    prices = _prices(spark, root)
    bars = distinct_bars(prices)
    out = add_relative_strength(with_comparison_series(bars, None, read_table(spark, root, "sector_map"), None, prices))
    return out.select(*KEY, "Sector", "Sector_Close", "RelToSector20D")


# ---- signals ------------------------------------------------------------------------------

def trend_state_flags(spark: SparkSession, root: str) -> DataFrame:
    out = ind.add_bollinger_bands(ind.add_moving_averages(_bars(spark, root)))
    out = sig.add_trend_states(add_exponential_averages(out, ema=False, macd=True))
    return out.select(
        *KEY, "GoldenCross_ShortOverLong", "DeathCross_ShortUnderLong", "BB_Breakout_Upper", "BB_Breakdown_Lower",
        "MACD_AboveZero",
    )


def macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    out = add_exponential_averages(_bars(spark, root).select(*KEY, "Close"), ema=False, macd=True, crosses=True)
    return out.select(*KEY, "MACD_BullCross", "MACD_BearCross")


def rsi_ranges(spark: SparkSession, root: str) -> DataFrame:
    out = sig.add_rsi_ranges(ind.add_rsi(_bars(spark, root)))
    return out.select(*KEY, "RSI_BullRange", "RSI_BearRange", "RSI_Divergence_Flag")


def atr_breakout(spark: SparkSession, root: str) -> DataFrame:
    return sig.add_atr_breakout(ind.add_average_range(_bars(spark, root))).select(*KEY, "ATR_Breakout_Flag")


def volume_expansion(spark: SparkSession, root: str) -> DataFrame:
    return sig.add_volume_expansion(ind.add_volume_ratio(_bars(spark, root))).select(*KEY, "Vol_Expansion_Flag")


def tech_confirm(spark: SparkSession, root: str) -> DataFrame:
    out = ind.add_volume_ratio(ind.add_rsi(ind.add_moving_averages(_bars(spark, root))))
    return sig.add_tech_confirm(out).select(*KEY, "Tech_Confirm")


def radar_score(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root, [*KEY, "Radar_Pass", "Radar_Score"])


def buy_decision(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root, [*KEY, "Buy_Signal", "Signal_Light"])


def composite_signals(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root, [*KEY, *SIGNAL_COLUMNS])


# ---- daily job outputs and reports --------------------------------------------------------

def daily_metrics_run(spark: SparkSession, root: str) -> DataFrame:
    """The full daily table (68 columns) with the default benchmark and the sector map."""
    return _daily(spark, root)


def daily_template_export(spark: SparkSession, root: str) -> DataFrame:
    """The daily table narrowed to the 65 export columns, in template order."""
    return daily_template(_daily(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root, SNAPSHOT_COLUMNS)


def watchlist_file(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist written as one CSV file for the import by hand, and read back: each record, its text and its fields."""
    rows = watchlist(_latest(spark, root, SNAPSHOT_COLUMNS), read_table(spark, root, "universe"))
    path = f"{new_table_folder(spark, 'watchlist')}/tickers.csv"
    csv_file.write_csv_file(rows, path, "Ticker")
    return csv_file.read_csv_file(spark, path, rows.schema)


def watchlist_export(spark: SparkSession, root: str) -> DataFrame:
    """The twenty columns of the written watchlist."""
    return watchlist_file(spark, root).select(*WATCHLIST_COLUMNS)


# ---- screener -----------------------------------------------------------------------------

def screener_scan(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root)


def rsi_band(spark: SparkSession, root: str) -> DataFrame:
    return scr.rsi_band(_scan(spark, root))


def valuation_bands(spark: SparkSession, root: str) -> DataFrame:
    return scr.valuation_bands(_scan(spark, root))


def quality_bands(spark: SparkSession, root: str) -> DataFrame:
    return scr.quality_bands(_scan(spark, root))


def screener_display_values(spark: SparkSession, root: str) -> DataFrame:
    return scr.display_values(_scan(spark, root))


def screener_reasons(spark: SparkSession, root: str) -> DataFrame:
    return scr.reason_items(_scan(spark, root))


def score_comparison(spark: SparkSession, root: str) -> DataFrame:
    return scr.score_comparison(_scan(spark, root))


def rsi_comparison(spark: SparkSession, root: str) -> DataFrame:
    return scr.rsi_comparison(_scan(spark, root))


def stock_lookup(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return scr.stock_lookup(_scan(spark, root), symbol)


def screener_report(spark: SparkSession, root: str) -> DataFrame:
    return scr.screener_report(_scan(spark, root))


def screener_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The screener export brought up to date from the stored bars: written as a table and as the file that the screener reads."""
    out = new_table_folder(spark, "screener")
    ingest.run_screener_refresh(read_table(spark, root, "screener"), _bars(spark, root), out)
    return spark.read.parquet(f"{out}/rows")


# ---- scheduled run ------------------------------------------------------------------------

def scheduled_daily_run(spark: SparkSession, root: str, code: str = "000951", name: str = "MKT300") -> DataFrame:
    """The whole daily job from landed vendor files; writes its tables to a fresh shared folder, returns the snapshot."""
    from candela.plans.scheduled import run_from_landed_files

    tables = {t: read_table(spark, root, t) for t in ("vendor_bars", "universe", "index_quotes", "sector_map")}
    out = new_table_folder(spark, "daily-run")
    run_from_landed_files(spark, **tables, out_root=out, code=code, name=name)
    return sinks.read_versioned(spark, f"{out}/snapshot").select(*SNAPSHOT_COLUMNS)


# ---- streaming ----------------------------------------------------------------------------

def streaming_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed vendor files of ``root`` into a fresh bar table; return the final table."""
    from candela.streaming.bar_ingest import BarIngestStream, landed_files, landed_stream

    job = BarIngestStream(new_table_folder(spark, "bar-ingest"))
    job.run(landed_stream(spark, landed_files(root))).awaitTermination()
    return job.bars(spark, read_table(spark, root, "universe"))


def streaming_signal_update(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed vendor files of ``root``, keeping a snapshot per ticker; return the final snapshot."""
    from candela.streaming.bar_ingest import landed_files, landed_stream
    from candela.streaming.signal_update import SignalUpdateStream

    job = SignalUpdateStream(
        new_table_folder(spark, "signal-update"),
        read_table(spark, root, "universe"),
        read_optional_table(spark, root, "index_levels"),
        read_optional_table(spark, root, "sector_map"),
    )
    job.run(landed_stream(spark, landed_files(root))).awaitTermination()
    return job.current_snapshot(spark)
