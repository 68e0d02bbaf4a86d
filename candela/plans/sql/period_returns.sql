-- 1-, 5- and 20-bar returns of the forward-filled close, and the 20-bar rate of change.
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
f AS (SELECT Ticker, Date, last_value(Close IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM bars)
SELECT Ticker, Date,
  f / NULLIF(lag(f, 1) OVER o, 0) - 1 AS Ret1D,
  f / NULLIF(lag(f, 5) OVER o, 0) - 1 AS Ret5D,
  f / NULLIF(lag(f, 20) OVER o, 0) - 1 AS Ret20D,
  f / NULLIF(lag(f, 20) OVER o, 0) - 1 AS ROC_20
FROM f
WINDOW o AS (PARTITION BY Ticker ORDER BY Date)
