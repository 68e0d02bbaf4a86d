-- 14-bar RSI from simple means of gains and losses; null when the mean loss is 0.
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
d AS (SELECT Ticker, Date, Close - lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS d FROM bars),
g AS (
  SELECT Ticker, Date,
    CASE WHEN count(d) OVER w = 14 THEN avg(greatest(d, 0)) OVER w END AS up,
    CASE WHEN count(d) OVER w = 14 THEN avg(greatest(-d, 0)) OVER w END AS down
  FROM d
  WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, 100 - 100 / (1 + up / NULLIF(down, 0)) AS RSI14 FROM g
