"""The valuation screener export: a CSV of text fields, read with real CSV quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.parsing import leading_number_or_zero
from candela.schemas import SCREENER_NUMBER_COLUMNS, SCREENER_SCHEMA, require_columns


def read_screener_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a screener CSV export: header row, double-quoted fields (commas inside stay inside).

    ``line_no`` becomes an increasing key in file order (not a consecutive line
    number), which is all that order-dependent steps such as the first-row
    lookup need; no task has to see the whole file.
    """
    fields = [f for f in SCREENER_SCHEMA.fieldNames() if f != "line_no"]
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .schema(", ".join(f"{c} string" for c in fields))
        .csv(path)
    )
    return raw.select(F.monotonically_increasing_id().alias("line_no"), *fields)


def screener_scan(screener: DataFrame) -> DataFrame:
    """The nine numeric text fields as numbers, the way the screener reads them.

    Each is the longest leading decimal number after leading white space; null,
    empty, unparsable text and 'NaN' read as 0. Other columns are unchanged.
    """
    require_columns(screener, SCREENER_SCHEMA.fieldNames(), "screener export")
    return screener.select(
        F.col("line_no").cast("long").alias("line_no"),
        "symbol",
        "name",
        *[leading_number_or_zero(c).alias(c) for c in SCREENER_NUMBER_COLUMNS],
        "technical_reasons",
        "fundamental_reasons",
    )
