"""Config tables landed as tables: the ticker list, the sector map and index levels.

Config files have an order that DataFrames lack, so every reader takes the
explicit ``line_no`` column: a later line overrides an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.parsing import nan_to_null
from candela.schemas import require_columns

# Exchange suffixes the vendor serves (case-sensitive).
SUPPORTED_SUFFIXES = (".SH", ".SZ")


def universe_tickers(universe: DataFrame) -> DataFrame:
    """Distinct non-null tickers of the ticker list, exactly as written."""
    require_columns(universe, ["Ticker"], "ticker list")
    return universe.where(F.col("Ticker").isNotNull()).select("Ticker").distinct()


def vendor_code_of(ticker: Column) -> Column:
    """The vendor's code: the text before the first dot of a '.SH' / '.SZ' ticker, else null."""
    supported = ticker.endswith(SUPPORTED_SUFFIXES[0])
    for suffix in SUPPORTED_SUFFIXES[1:]:
        supported = supported | ticker.endswith(suffix)
    return F.when(supported, F.substring_index(ticker, ".", 1))


def vendor_codes(universe: DataFrame) -> DataFrame:
    """Each listed ticker with its vendor code (null when unsupported)."""
    return universe_tickers(universe).withColumn("code", vendor_code_of(F.col("Ticker")))


def last_line_per_ticker(table: DataFrame, *values: str) -> DataFrame:
    """For each non-null Ticker, the given columns of its line with the greatest line_no."""
    require_columns(table, ["line_no", "Ticker", *values], "config table")
    latest = F.max(F.struct("line_no", *values))
    return (
        table.where(F.col("Ticker").isNotNull())
        .groupBy("Ticker")
        .agg(latest.alias("_last"))
        .select("Ticker", *[F.col("_last")[v].alias(v) for v in values])
    )


def sector_lookup(sector_map: DataFrame) -> DataFrame:
    """One sector per ticker; the last line wins. Labels are kept exactly as written."""
    return last_line_per_ticker(sector_map, "Sector")


def sector_map_conflicts(sector_map: DataFrame) -> DataFrame:
    """Tickers given two or more distinct non-null sectors, with line and sector counts."""
    require_columns(sector_map, ["line_no", "Ticker", "Sector"], "sector map")
    return (
        sector_map.where(F.col("Ticker").isNotNull())
        .groupBy("Ticker")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("Sector").alias("n_sectors"),
            F.max(F.struct("line_no", "Sector"))["Sector"].alias("final_sector"),
        )
        .where(F.col("n_sectors") >= 2)
    )


def universe_names(universe: DataFrame) -> DataFrame:
    """Name and Sector of each ticker's last line of the ticker list."""
    return last_line_per_ticker(universe, "Name", "Sector")


def benchmark_series(index_levels: DataFrame | None, symbol: str) -> DataFrame | None:
    """One index series (exact Symbol match) as (Date, Bench_Close), one row per Date.

    A Date with several closes takes the highest, so that joining the series never adds bars. Returns None when there
    is no index table.
    """
    if index_levels is None:
        return None
    require_columns(index_levels, ["Symbol", "Date", "Close"], "index table")
    close = nan_to_null(F.col("Close").cast("double"))
    return index_levels.where(F.col("Symbol") == F.lit(symbol)).groupBy(F.col("Date").cast("date").alias("Date")).agg(F.max(close).alias("Bench_Close"))
