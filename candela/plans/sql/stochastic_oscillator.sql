-- Stochastic %K over 14 bars on a 0-1 scale, and %D, its 3-bar mean.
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
k AS (
  SELECT Ticker, Date,
    (Close - CASE WHEN count(Low) OVER w = 14 THEN min(Low) OVER w END)
      / NULLIF(CASE WHEN count(High) OVER w = 14 THEN max(High) OVER w END
               - CASE WHEN count(Low) OVER w = 14 THEN min(Low) OVER w END, 0) AS Stoch_K
  FROM bars
  WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, Stoch_K,
  CASE WHEN count(Stoch_K) OVER w3 = 3 THEN avg(Stoch_K) OVER w3 END AS Stoch_D
FROM k
WINDOW w3 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
