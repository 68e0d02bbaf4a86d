"""Signals worked out one bar after the other from a ticker's past, for comparison with the jobs on small tables.

Values computed in another order differ in their last digits. A comparison of two values that close could go either way, so
bars on which one happens are marked as open.
"""

from __future__ import annotations

import math
from collections import defaultdict

LIGHTS = {"BUY": "🟢", "WATCH": "🟡", "AVOID": "🔴"}


def exponential_mean(values, span, adjusted):
    """Exponential means, from the recurrence. Missing values leave the mean as it is, but older weights still fade."""
    a = 2 / (span + 1)
    out, y, num, den, gap = [], None, 0.0, 0.0, 0
    for x in values:
        if adjusted:
            num *= 1 - a
            den *= 1 - a
            if x is not None:
                num += x
                den += 1
            out.append(num / den if den else None)
        elif x is None:
            gap += 1
            out.append(y)
        else:
            w = (1 - a) ** (gap + 1)
            y = x if y is None else (w * y + a * x) / (w + a)
            gap = 0
            out.append(y)
    return out


def number(x):
    return None if x is None or math.isnan(x) else float(x)


def mean(values, n):
    """The mean of the last n values, if there are that many and none is missing."""
    last = values[-n:]
    return None if len(last) < n or None in last else math.fsum(last) / n


def growth(values, n):
    """The last known value over the one known n bars before; None without either."""
    known = [next((v for v in reversed(part) if v is not None), None) for part in (values, values[: len(values) - n])]
    return known[0] / known[1] if len(values) > n and known[0] is not None and known[1] else None


class Comparisons:
    """Comparisons on one bar; ``open`` tells whether one of them was too close to call."""

    def __init__(self):
        self.open = False

    def above(self, a, b, scale=None, or_equal=False):
        if a is None or b is None:
            return False
        gap = abs(a - b)
        self.open |= gap <= 1e-9 * (scale or max(abs(a), abs(b))) and (gap > 0 or or_equal)
        return a > b or or_equal and a == b


def ticker_rows(ticker, sector, bars, index, sector_means):
    """Every bar of a ticker with its signals. ``bars`` are (date, high, low, close, volume) in date order."""
    closes, volumes, ranges, average_ranges, gains, losses, marks, sector_closes = ([] for _ in range(8))
    all_closes = [b[3] for b in bars]
    fast, slow = (exponential_mean(all_closes, n, True) for n in (12, 26))
    line = [None if f is None else f - s for f, s in zip(fast, slow)]
    signal, ema20 = exponential_mean(line, 9, True), exponential_mean(all_closes, 20, False)
    side_before = None
    for i, (date, high, low, close, volume) in enumerate(bars):
        moved = None if i == 0 or close is None or closes[-1] is None else close - closes[-1]
        gains.append(None if moved is None else max(moved, 0.0))
        losses.append(None if moved is None else max(-moved, 0.0))
        closes.append(close)
        volumes.append(volume)
        ranges.append(None if high is None or low is None else high - low)
        average_ranges.append(mean(ranges, 14))
        marks.append(index.get(date))
        sector_closes.append(sector_means.get((sector, date)))

        ma20, ma50, ma200 = (mean(closes, n) for n in (20, 50, 200))
        spread = None if ma20 is None else 2 * math.sqrt(math.fsum((c - ma20) ** 2 for c in closes[-20:]) / 19)
        up, down = mean(gains, 14), mean(losses, 14)
        rsi = 100 * up / (up + down) if down else None
        usual = mean(volumes, 20)
        busy = volume / usual if usual else None
        usual_range = mean(average_ranges, 20)
        own, market, peers = (growth(v, 20) for v in (closes, marks, sector_closes))

        check = Comparisons()
        above = check.above
        level = abs(close or 1.0)
        side = None if line[i] is None else above(line[i], signal[i], level) - above(signal[i], line[i], level)
        beats_sector, beats_index = above(own, peers), above(own, market)
        row = {
            "GoldenCross_ShortOverLong": above(ma50, ma200),
            "DeathCross_ShortUnderLong": above(ma200, ma50),
            "BB_Breakout_Upper": spread is not None and above(close, ma20 + spread),
            "BB_Breakdown_Lower": spread is not None and above(ma20 - spread, close),
            "MACD_AboveZero": above(fast[i], slow[i]),
            "MACD_BullCross": side_before is not None and side_before <= 0 and side == 1,
            "MACD_BearCross": side_before is not None and side_before >= 0 and side == -1,
            "RSI_BullRange": above(rsi, 48.0, or_equal=True),
            "RSI_BearRange": above(45.0, rsi, or_equal=True),
            "RSI_Divergence_Flag": False,
            "ATR_Breakout_Flag": usual_range is not None and above(average_ranges[-1], 1.5 * usual_range, or_equal=True),
            "Vol_Expansion_Flag": above(busy, 1.2, or_equal=True),
            "Radar_Pass": beats_sector or beats_index,
        }
        row["Tech_Confirm"] = above(close, ma200) and above(close, ma50) and row["RSI_BullRange"] and row["Vol_Expansion_Flag"]
        points = {"Tech_Confirm": 20, "Radar_Pass": 20, "MACD_AboveZero": 15, "GoldenCross_ShortOverLong": 15, "RSI_BullRange": 10, "Vol_Expansion_Flag": 10}
        score = sum(p for name, p in points.items() if row[name]) + 10 * beats_sector
        decision = ("BUY" if row["Tech_Confirm"] else "WATCH") if row["Radar_Pass"] else "AVOID"
        yield {
            "Ticker": ticker, "Date": date, "Sector": sector, "Close": close, **{name: int(flag) for name, flag in row.items()},
            "Radar_Score": score, "Buy_Signal": decision, "Signal_Light": LIGHTS[decision], "EMA20": ema20[i],
            "MACD_Line": line[i], "MACD_Signal": signal[i], "open": check.open,
            "RelToSector20D": None if own is None or peers is None else own - peers,
            "RelToBenchmark20D": None if own is None or market is None else own - market,
        }
        side_before = side


def daily_rows(prices, index_levels, sector_map, symbol="MKT300"):
    """All bars of the price table with their signals, from three lists of dicts."""
    sectors = {r["Ticker"]: r["Sector"] for r in sorted(sector_map, key=lambda r: r["line_no"]) if r["Ticker"] is not None}
    index: dict = {}
    for r in index_levels:
        close = number(r["Close"])
        # Of several closes of one day the highest counts.
        if r["Symbol"] == symbol and close is not None:
            index[r["Date"]] = max(close, index.get(r["Date"], close))
    by_ticker, members = defaultdict(set), defaultdict(list)
    for r in prices:
        by_ticker[r["Ticker"]].add((r["Date"], *(number(r[c]) for c in ("High", "Low", "Close", "Volume", "Open", "Turnover", "AdjClose"))))
    for ticker, bars in by_ticker.items():
        for date, _, _, close, *_ in bars:
            if close is not None and sectors.get(ticker) is not None:
                members[sectors[ticker], date].append(close)
    means = {key: math.fsum(closes) / len(closes) for key, closes in members.items()}
    return [row for t, bars in by_ticker.items() for row in ticker_rows(t, sectors.get(t), sorted((b[:5] for b in bars), key=lambda b: b[0]), index, means)]
