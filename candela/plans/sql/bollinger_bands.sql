-- 20-bar Bollinger bands at two sample standard deviations, with width and %B.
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
s AS (
  SELECT Ticker, Date, Close,
    CASE WHEN count(Close) OVER w = 20 THEN avg(Close) OVER w END AS m,
    CASE WHEN count(Close) OVER w = 20 THEN stddev_samp(Close) OVER w END AS sd
  FROM bars
  WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, m AS BB_Middle, m + 2 * sd AS BB_Upper, m - 2 * sd AS BB_Lower,
  ((m + 2 * sd) - (m - 2 * sd)) / NULLIF(m, 0) AS BB_Width,
  (Close - (m - 2 * sd)) / NULLIF((m + 2 * sd) - (m - 2 * sd), 0) AS BB_PctB
FROM s
