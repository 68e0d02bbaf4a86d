"""Shares whose daily returns move together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tickers whose returns are sent to a task together, those compared as one matrix, and the days of a year.
BLOCK, STRIP, DAYS = 4096, 256, 366


def _centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The returns, which of them exist, and the returns less their row's median, with 0 for missing ones.

    The median of equal values is exactly that value, so a price that never moves gives exact zeros.
    """
    present = ~np.isnan(values)
    return values, present.astype(float), np.where(present, values - np.nanmedian(values, axis=1, keepdims=True), 0.0)


def correlations(left: tuple, right: tuple, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common days of every left row with every right one, both as ``_centred`` gives them.

    It is NaN for fewer than ``least_days`` common days, and where all returns of one side are equal on them.
    """
    (_, on_left, x), (_, on_right, y) = left, right
    days = on_left @ on_right.T
    n = np.maximum(days, 1)
    sum_x, sum_y, squares_x, squares_y = x @ on_right.T, on_left @ y.T, (x * x) @ on_right.T, on_left @ (y * y).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    usable = (days >= least_days) & (squares_x > 0) & (squares_y > 0)
    # Differences of nearly equal sums have lost their digits: such pairs are computed again from their own returns.
    unsafe = usable & ((spread_x < 1e-5 * squares_x) | (spread_y < 1e-5 * squares_y))
    usable &= ~unsafe
    found = np.full(days.shape, np.nan)
    found[usable] = (x @ y.T - sum_x * sum_y / n)[usable] / np.sqrt(spread_x[usable] * spread_y[usable])
    for i, j in np.argwhere(unsafe):
        common = (on_left[i] * on_right[j]).astype(bool)
        a, b = left[0][i, common], right[0][j, common]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            found[i, j] = np.corrcoef(a, b)[0, 1]
    return np.clip(found, -1, 1), days.astype(np.int64)


class _Best:
    """The k highest correlations of each ticker so far, with the peer's place in its block and the common days."""

    def __init__(self, n: int, k: int):
        self.k, self.kept = k, (np.full((n, k), -np.inf), np.zeros((n, k), np.int64), np.zeros((n, k), np.int64))

    def add(self, rows: slice, first: int, found: np.ndarray, days: np.ndarray) -> None:
        """Correlations of the tickers in ``rows`` with those from place ``first`` on; NaN for none."""
        places = np.broadcast_to(np.arange(first, first + found.shape[1]), found.shape)
        joined = [np.hstack([old[rows], new]) for old, new in zip(self.kept, (np.where(np.isnan(found), -np.inf, found), places, days))]
        top = np.argpartition(-joined[0], self.k - 1, axis=1)[:, : self.k]
        for old, new in zip(self.kept, joined):
            old[rows] = np.take_along_axis(new, top, 1)

    def rows(self, year: int, own: np.ndarray, others: np.ndarray) -> pd.DataFrame:
        score, places, days = (a.ravel() for a in self.kept)
        some = np.isfinite(score)
        return pd.DataFrame({"year": year, "Ticker": np.repeat(own, self.k)[some], "peer": others[places[some]], "correlation": score[some], "n_days": days[some]})


def correlated_peers(returns: DataFrame, n_tickers: int, k: int = 5, least_days: int = 60) -> DataFrame:
    """For each year and ticker, the k tickers whose returns correlate most with its own over their common days.

    ``returns`` has Ticker, Date and Ret1D, one row for each day; ``n_tickers`` (an estimate will do) sets the number of
    blocks. Every two tickers are compared, strip by strip as matrix products, once for both sides; each pair of blocks
    is a row of its own, so a task's memory doesn't grow, and passes on only k peers for each of its tickers.
    """
    n_blocks = n_tickers // BLOCK + 1
    at = F.struct((F.dayofyear("Date") - 1).alias("day"), F.col("Ret1D").alias("value"))
    series = returns.where("Ret1D is not null").groupBy(F.year("Date").alias("year"), "Ticker").agg(F.collect_list(at).alias("at"))
    block = F.pmod(F.xxhash64("Ticker"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = series.groupBy("year", block).agg(F.array_sort(F.collect_list(F.struct("Ticker", "at"))).alias("members"))
    # Long arrays for the whole block: tickers, their numbers of returns, and all days and returns one after another.
    at = F.flatten("members.at")
    side = F.struct(F.col("members.Ticker").alias("tickers"), F.transform("members", lambda m: F.size(m["at"])).alias("sizes"), at["day"].alias("days"), at["value"].alias("values"))
    left = blocks.select("year", F.col("block").alias("first"), side.alias("left"), F.explode(F.sequence("block", F.lit(n_blocks - 1))).alias("block"))
    right = blocks.select("year", "block", side.alias("right"), F.explode(F.sequence(F.lit(0), "block")).alias("first"))
    # The rows are large and repeated, so neither side may be broadcast, however small the blocks are before that.
    pair = ["year", "first", "block"]
    n_tasks = 8 * n_blocks**2
    pairs = left.repartition(n_tasks, *pair).join(right.repartition(n_tasks, *pair).hint("merge"), pair)

    def dense(side) -> tuple[np.ndarray, list[tuple]]:
        """The tickers of a block, and their returns by day in strips."""
        values = np.full((len(side["tickers"]), DAYS), np.nan)
        values[np.repeat(np.arange(len(values)), side["sizes"]), side["days"]] = side["values"]
        return np.asarray(side["tickers"], object), [_centred(values[i : i + STRIP]) for i in range(0, len(values), STRIP)]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                same = pair.first == pair.block
                own, x = dense(pair.left)
                others, y = (own, x) if same else dense(pair.right)
                best = _Best(len(own), k)
                best_others = best if same else _Best(len(others), k)
                for i, strip in enumerate(x):
                    for j in range(i if same else 0, len(y)):
                        found, days = correlations(strip, y[j], least_days)
                        if same and i == j:
                            np.fill_diagonal(found, np.nan)
                        best.add(slice(i * STRIP, (i + 1) * STRIP), j * STRIP, found, days)
                        if not (same and i == j):
                            best_others.add(slice(j * STRIP, (j + 1) * STRIP), i * STRIP, found.T, days.T)
                yield best.rows(pair.year, own, others)
                if not same:
                    yield best_others.rows(pair.year, others, own)

    near = pairs.mapInPandas(compare, "year int, Ticker string, peer string, correlation double, n_days bigint")
    order = Window.partitionBy("year", "Ticker").orderBy(F.desc("correlation"), "peer")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "Ticker", "rank", "peer", "correlation", "n_days")
