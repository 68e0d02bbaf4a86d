"""The stored daily bar panel: scan with a declared schema, NaN read as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parsing import nan_to_null
from candela.schemas import BAR_COLUMNS, BAR_NUMERIC_COLUMNS, BAR_SCHEMA, require_columns


def conform_prices(df: DataFrame) -> DataFrame:
    """Project a bar panel onto the declared bar schema, NaN read as null.

    Repeated rows are kept. A missing required column raises an error naming it.
    """
    require_columns(df, BAR_COLUMNS, "price table")
    return df.select(
        F.col("Ticker").cast("string").alias("Ticker"),
        F.col("Date").cast("date").alias("Date"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in BAR_NUMERIC_COLUMNS],
    )


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored bar panel (Parquet, or CSV with a header) and conform it."""
    if fmt == "csv":
        raw = spark.read.schema(BAR_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return conform_prices(raw)


def keyed_bars(prices: DataFrame) -> DataFrame:
    """The rows of a conformed panel that have a Ticker and a Date, repeats kept."""
    return prices.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull())


def distinct_bars(prices: DataFrame) -> DataFrame:
    """The distinct rows of a conformed panel (a bar needs its Ticker and Date).

    The dedup aggregates map-side first, so a large group of copies is reduced
    before it crosses the network. Stating the non-null key here also gives
    every branch that reads the bars the same plan, so Spark reuses one shuffle
    for all of them.
    """
    return keyed_bars(prices).dropDuplicates()
