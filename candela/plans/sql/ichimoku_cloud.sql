-- Ichimoku lines: midpoints of 9, 26 and 52 bars, leading spans from 26 bars earlier, close 26 bars later.
WITH bars AS (
  SELECT DISTINCT Ticker, Date,
    CASE WHEN lower(Open::VARCHAR) LIKE '%nan' THEN NULL ELSE Open END AS Open,
    CASE WHEN lower(High::VARCHAR) LIKE '%nan' THEN NULL ELSE High END AS High,
    CASE WHEN lower(Low::VARCHAR) LIKE '%nan' THEN NULL ELSE Low END AS Low,
    CASE WHEN lower(Close::VARCHAR) LIKE '%nan' THEN NULL ELSE Close END AS Close,
    CASE WHEN lower(AdjClose::VARCHAR) LIKE '%nan' THEN NULL ELSE AdjClose END AS AdjClose,
    CASE WHEN lower(Volume::VARCHAR) LIKE '%nan' THEN NULL ELSE Volume END AS Volume,
    CASE WHEN lower(Turnover::VARCHAR) LIKE '%nan' THEN NULL ELSE Turnover END AS Turnover
  FROM prices
),
m AS (
  SELECT Ticker, Date, Close,
    CASE WHEN count(High) OVER w9 = 9 AND count(Low) OVER w9 = 9 THEN (max(High) OVER w9 + min(Low) OVER w9) / 2 END AS t,
    CASE WHEN count(High) OVER w26 = 26 AND count(Low) OVER w26 = 26 THEN (max(High) OVER w26 + min(Low) OVER w26) / 2 END AS k,
    CASE WHEN count(High) OVER w52 = 52 AND count(Low) OVER w52 = 52 THEN (max(High) OVER w52 + min(Low) OVER w52) / 2 END AS s
  FROM bars
  WINDOW w9 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
         w26 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
         w52 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, t AS Ichimoku_Tenkan, k AS Ichimoku_Kijun,
  lag((t + k) / 2, 26) OVER o AS Ichimoku_SenkouA,
  lag(s, 26) OVER o AS Ichimoku_SenkouB,
  lead(Close, 26) OVER o AS Ichimoku_Chikou
FROM m
WINDOW o AS (PARTITION BY Ticker ORDER BY Date)
