-- Sample standard deviation of 20 one-bar returns, annualised by sqrt(252).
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
f AS (SELECT Ticker, Date, last_value(Close IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM bars),
r AS (SELECT Ticker, Date, f / NULLIF(lag(f) OVER (PARTITION BY Ticker ORDER BY Date), 0) - 1 AS r FROM f)
SELECT Ticker, Date,
  CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w * sqrt(252) END AS HV20
FROM r
WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
