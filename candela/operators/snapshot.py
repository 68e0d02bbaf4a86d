"""Latest-bar snapshot and the watchlist export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.plans.sizing import join_small
from candela.schemas import SNAPSHOT_COLUMNS, WATCHLIST_COLUMNS
from candela.sources.config import universe_names

WATCHLIST_EMPTY = ["Suggest_Action", "Data_Updated_At", "Status"]


def latest_rows(daily: DataFrame, columns: list[str], key: str = "Ticker", order: str = "Date") -> DataFrame:
    """Each key's row with the greatest ``order`` value, nulls included, narrowed to ``columns``.

    For stored tables: one aggregation, with a shuffle of each task's latest rows.
    """
    values = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*values), order)
    return daily.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in values])


def latest_snapshot(daily: DataFrame) -> DataFrame:
    """The fifteen snapshot columns of each ticker's latest bar (Ticker once, no Date)."""
    return latest_rows(daily, SNAPSHOT_COLUMNS)


def watchlist(snapshot: DataFrame, universe: DataFrame) -> DataFrame:
    """The twenty-column watchlist: snapshot values with the ticker list's Name and Sector.

    Name and Sector come from the ticker's last line of the ticker list (exact
    match), so Sector is the list's label; the three planning columns stay null.
    """
    names = universe_names(universe)
    out = join_small(snapshot, names, "Ticker", "left")
    out = out.withColumns({c: F.lit(None).cast("string") for c in WATCHLIST_EMPTY})
    return out.select(*WATCHLIST_COLUMNS)
