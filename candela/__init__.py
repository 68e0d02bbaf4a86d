"""candela: daily market-bar analytics on Apache Spark.

The library turns landed vendor quotes into canonical daily OHLCV bars, computes
technical indicators per ticker, measures each ticker against its sector and a
market index, and derives signals, scores, snapshots and screener reports.
Every step is a DataFrame transform; the jobs in ``candela.plans`` compose them.
"""

__version__ = "0.1.0"
