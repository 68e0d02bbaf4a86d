"""Past price patterns that resemble each share's latest one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tickers whose latest patterns, and whose histories, are compared together.
PATTERN_BLOCK, HISTORY_BLOCK = 16384, 256
#: Patterns of one matrix product, few enough for its result to stay in the processor's cache.
CHUNK = 128
#: More than single precision can change a similarity by.
ROUNDING = 1e-5
FOUND = "Ticker string, match_ticker string, start int, end int, similarity double, later_return double"


def _shapes(stretches: np.ndarray) -> np.ndarray:
    """Rows moved to mean 0 and scaled to length 1, so that inner products are correlations; NaN where none is defined."""
    usable = np.isfinite(stretches).all(axis=1)
    usable[usable] = np.ptp(stretches[usable], axis=1) > 0
    out = np.full(stretches.shape, np.nan)
    centred = stretches[usable] - stretches[usable].mean(axis=1, keepdims=True)
    out[usable] = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    return out


def _past_stretches(closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First bars and shapes of a history's stretches that ended at least ``length`` bars before its last bar."""
    if len(closes) < 2 * length:
        return np.empty(0, int), np.empty((0, length))
    shapes = _shapes(np.lib.stride_tricks.sliding_window_view(closes[:-length], length))
    starts = np.flatnonzero(np.isfinite(shapes[:, 0]))
    return starts, shapes[starts]


def _highest(patterns: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Each pattern's highest similarity to any of the stretches, in single precision."""
    if not len(stretches):
        return np.full(len(patterns), -np.inf, np.float32)
    across = np.ascontiguousarray(stretches.T, np.float32)
    return np.concatenate([(patterns[i : i + CHUNK] @ across).max(axis=1) for i in range(0, len(patterns), CHUNK)])


def _best_matches(names: np.ndarray, patterns: np.ndarray, histories: list[tuple], length: int, k: int) -> pd.DataFrame | None:
    """For each pattern, the k histories (ticker, days, closes) with the most similar stretch, and that stretch.

    All are compared in single precision first; those that may be among the k best are then compared exactly.
    """
    rough = patterns.astype(np.float32)
    highest = np.stack([_highest(rough, _past_stretches(closes, length)[1]) for _, _, closes in histories], axis=1)
    least = np.partition(highest, -k, axis=1)[:, -k] if len(histories) > k else np.full(len(names), -np.inf)
    near = np.isfinite(highest) & (highest >= least[:, None] - 2 * ROUNDING)
    found = []
    for (ticker, days, closes), rows in zip(histories, near.T):
        if not rows.any():
            continue
        starts, stretches = _past_stretches(closes, length)
        own = patterns[rows]
        best = np.concatenate([(own[i : i + CHUNK] @ stretches.T).argmax(axis=1) for i in range(0, len(own), CHUNK)])
        start = starts[best]
        end = start + length - 1
        with np.errstate(divide="ignore", invalid="ignore"):
            later = closes[end + length] / closes[end] - 1
        later = pd.Series(later).where(np.isfinite(later), None)
        found.append(pd.DataFrame({"Ticker": names[rows], "match_ticker": ticker, "start": days[start], "end": days[end], "similarity": (own * stretches[best]).sum(axis=1), "later_return": later}))
    if not found:
        return None
    return pd.concat(found).sort_values(["similarity", "match_ticker"], ascending=[False, True]).groupby("Ticker").head(k)


def similar_patterns(bars: DataFrame, n_tickers: int, k: int = 10, length: int = 20) -> DataFrame:
    """For each ticker's last ``length`` closes, the k tickers with the most similar past stretch, and what followed it.

    ``bars`` has Ticker, Date and Close, one row for each day; ``n_tickers`` (an estimate will do) sets the number of
    blocks. Similarity is the Pearson correlation of the closes; stretches with a missing close, or of equal ones, have
    none. Every history meets every pattern, block by block as matrix products, and each pair of blocks passes on only k
    matches for each pattern. The work grows with the square of the number of tickers, the memory of a task doesn't.
    """
    bar = F.struct(F.unix_date("Date").alias("day"), F.coalesce("Close", F.lit(float("nan"))).alias("close"))
    histories = bars.groupBy("Ticker").agg(F.array_sort(F.collect_list(bar)).alias("bars"))
    histories = histories.select("Ticker", F.col("bars.day").alias("days"), F.col("bars.close").alias("closes"))

    def block(size: int):
        return F.pmod(F.xxhash64("Ticker"), F.lit(n_tickers // size + 1)).cast("int")

    def gathered(rows: DataFrame, number, *values: str) -> DataFrame:
        """One row for each block: its tickers, and each of the values as one long array."""
        members = rows.groupBy(number).agg(F.array_sort(F.collect_list(F.struct("Ticker", *values))).alias("members"))
        return members.select(members.columns[0], F.col("members.Ticker").alias("tickers"), F.transform("members", lambda m: F.size(m[values[0]])).alias("sizes"), *[F.flatten(f"members.{v}").alias(v) for v in values])

    latest = histories.where(F.size("closes") >= length).select("Ticker", F.slice("closes", -length, length).alias("pattern"))
    latest = latest.where(~F.exists("pattern", F.isnan) & (F.array_min("pattern") < F.array_max("pattern")))
    patterns = gathered(latest, block(PATTERN_BLOCK).alias("block"), "pattern").select("block", F.col("tickers").alias("names"), "pattern")
    past = gathered(histories, block(HISTORY_BLOCK).alias("part"), "days", "closes")
    # Each pair of blocks is a row of its own, dealt over the tasks by both numbers. The rows are large and repeated, so
    # neither side may be broadcast, however small the blocks are before they are repeated.
    n_parts, n_blocks = n_tickers // HISTORY_BLOCK + 1, n_tickers // PATTERN_BLOCK + 1
    patterns = patterns.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    past = past.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    dealt = (2 * n_parts * n_blocks, "block", "part")
    pairs = patterns.repartition(*dealt).join(past.repartition(*dealt).hint("merge"), ["block", "part"])

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                shapes = _shapes(np.asarray(pair.pattern, float).reshape(-1, length))
                ends = np.cumsum(pair.sizes)[:-1]
                histories = list(zip(pair.tickers, np.split(np.asarray(pair.days), ends), np.split(np.asarray(pair.closes, float), ends)))
                found = _best_matches(np.asarray(pair.names, object), shapes, histories, length, k)
                if found is not None:
                    yield found

    order = Window.partitionBy("Ticker").orderBy(F.desc("similarity"), "match_ticker")
    ranked = pairs.mapInPandas(compare, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "Ticker", "rank", "match_ticker", F.date_from_unix_date("start").alias("match_start"),
        F.date_from_unix_date("end").alias("match_end"), "similarity", "later_return",
    )
