"""Size-checked broadcast joins.

A side is broadcast only after its row count has been measured and its
estimated size is under the limit; beyond the limit the join stays a shuffle
join (which adaptive execution may still shrink at run time). The sides this is
used for are per-ticker config tables, one index series and the per-(sector,
day) series: all small next to the bar panel, but their size is checked rather
than assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a broadcast side, in bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


# Assumed width of a string value; other columns count 8 bytes.
STRING_WIDTH = 48


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df``."""
    width = sum(STRING_WIDTH if isinstance(f.dataType, T.StringType) else 8 for f in df.schema.fields) + 16
    return rows * width


def checked_broadcast(small: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> tuple[DataFrame, bool]:
    """Measure ``small``; return it marked for broadcast when it fits, unchanged otherwise.

    The side is not cached: a cache would outlive the run and go stale in a
    long-lived session when the table changes, and the sides measured here are
    cheap to read twice.
    """
    rows = small.count()
    if estimated_bytes(small, rows) <= limit_bytes:
        return F.broadcast(small), True
    return small, False


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its checked size allows."""
    side, _ = checked_broadcast(small, limit_bytes)
    return big.join(side, on, how)


def broadcast_within_bound(small: DataFrame, row_bound: int, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast when a proven bound on its row count keeps it under the limit.

    For sides derived from the large table (such as one row per sector and
    day), the bound is computed from cheap counts, so the side itself stays
    lazy and shares the large table's scan with the rest of the plan.
    """
    return F.broadcast(small) if estimated_bytes(small, row_bound) <= limit_bytes else small


def measure(**sides: DataFrame) -> dict[str, int]:
    """Row counts of several DataFrames in one Spark job (their stages run side by side)."""
    from functools import reduce

    parts = [df.select(F.lit(name).alias("side"), F.count(F.lit(1)).alias("rows")) for name, df in sides.items()]
    return {r["side"]: r["rows"] for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}
