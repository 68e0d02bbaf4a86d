-- Volume-weighted typical price since each ticker's first bar.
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
p AS (SELECT Ticker, Date, Volume, (High + Low + Close) / 3 * Volume AS pv FROM bars)
SELECT Ticker, Date,
  CASE WHEN pv IS NOT NULL THEN sum(pv) OVER w / NULLIF(sum(Volume) OVER w, 0) END AS VWAP
FROM p
WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
