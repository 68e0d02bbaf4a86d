"""Window building blocks for per-ticker time series.

Time is counted in bars: a ticker's rows ordered by Date, whatever the calendar
gap between them, so every frame is a ``rowsBetween`` frame.

Indicators are assembled with ``Layers``: each indicator puts its expressions
into numbered layers, where an expression may use the columns of earlier
layers. Applying the layers takes one projection per layer, so dozens of
indicators build a plan of a handful of window steps (all on one partitioning
and one sort) instead of one step per column.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "Ticker", order: str = "Date") -> WindowSpec:
    """Rows of one series (a ticker, a sector...) in date order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(window: WindowSpec, n: int) -> WindowSpec:
    """A bar and the n-1 bars before it."""
    return window.rowsBetween(-(n - 1), Window.currentRow)


def since_start(window: WindowSpec) -> WindowSpec:
    """Every bar from the first one up to the current bar."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rolling(agg, c: str | Column, n: int, window: WindowSpec) -> Column:
    """``agg`` over n bars, null unless all n inputs are present."""
    x = col_(c)
    frame = trailing(window, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def carried(c: str | Column, window: WindowSpec) -> Column:
    """The latest non-null value at or before each bar (forward fill)."""
    return F.last(col_(c), ignorenulls=True).over(since_start(window))


def prev(c: str | Column, k: int, window: WindowSpec) -> Column:
    """The value k bars earlier in the series."""
    return F.lag(col_(c), k).over(window)


def ratio_change(current: Column, earlier: Column) -> Column:
    """current / earlier - 1, null when either is null or earlier is 0."""
    return F.try_divide(current, earlier) - F.lit(1.0)


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it fails or is null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null on a null operand or a zero denominator."""
    return F.try_divide(numerator, denominator)


class Layers:
    """Expressions grouped into dependency layers, applied one projection per layer.

    ``put(layer, name, expr)`` adds a column; ``expr`` may use base columns and
    columns of lower layers. ``temp=True`` marks helper columns dropped at the end.
    """

    def __init__(self, window: WindowSpec | None = None):
        self.window = window if window is not None else series_window()
        self.layers: dict[int, dict[str, Column]] = {}
        self.temps: list[str] = []

    def put(self, layer: int, name: str, expr: Column, temp: bool = False) -> str:
        self.layers.setdefault(layer, {})[name] = expr
        if temp and name not in self.temps:
            self.temps.append(name)
        return name

    def sliding(self, name: str, agg, source: str | Column, n: int, layer: int, temp: bool = False) -> int:
        """Add ``agg`` of ``source`` over an n-bar frame at ``layer``, null unless all n are present."""
        self.put(layer, name, rolling(agg, source, n, self.window), temp)
        return layer

    def sliding_mean(self, name: str, source: str | Column, n: int, layer: int, temp: bool = False) -> int:
        """Add the n-bar mean of ``source`` at ``layer`` from one frame scan (for short windows).

        Null unless all n are present; a window of equal values returns exactly that value.
        """
        x = col_(source)
        frame = trailing(self.window, n)
        lo = F.min(x).over(frame)
        value = F.when(lo == F.max(x).over(frame), lo).otherwise(F.avg(x).over(frame))
        self.put(layer, name, F.when(F.count(x).over(frame) == n, value), temp)
        return layer

    def rolling_mean(self, name: str, source: str | Column, n: int, after: int = -1, temp: bool = False) -> int:
        """Add ``name``: the n-bar mean of ``source`` (available after layer ``after``), for long windows.

        The window is put together from blocks of up to 20 bars, so a bar costs a few dozen steps, not n, and only
        values inside the window count. Null unless all n inputs are present; a window of equal values returns exactly
        that value. Returns the layer of the result (after + 3).
        """
        block = max(b for b in range(1, 21) if n % b == 0)
        x, frame = col_(source), trailing(self.window, block)
        part = F.struct(F.sum(x).over(frame).alias("sum"), F.min(x).over(frame).alias("low"), F.max(x).over(frame).alias("high"), F.count(x).over(frame).alias("n"))
        self.put(after + 1, f"_{name}_block", part, temp=True)
        earlier = [F.lag(f"_{name}_block", k).over(self.window) for k in range(block, n, block)]
        self.put(after + 2, f"_{name}_parts", F.array(F.col(f"_{name}_block"), *earlier), temp=True)
        parts = [F.col(f"_{name}_parts")[k] for k in range(n // block)]
        low, high = (reduce(choose, (p[side] for p in parts)) for choose, side in ((F.least, "low"), (F.greatest, "high")))
        total, present = (reduce(add, (p[field] for p in parts)) for field in ("sum", "n"))
        self.put(after + 3, name, F.when(present == n, F.when(low == high, low).otherwise(total / F.lit(float(n)))), temp)
        return after + 3

    def apply(self, df: DataFrame) -> DataFrame:
        out = df
        for layer in sorted(self.layers):
            out = out.withColumns(self.layers[layer])
        return out.drop(*self.temps)
