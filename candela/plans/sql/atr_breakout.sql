-- ATR14 at least 1.5 times its own 20-bar mean.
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
a AS (
  SELECT Ticker, Date, CASE WHEN count(High - Low) OVER w = 14 THEN avg(High - Low) OVER w END AS atr
  FROM bars WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT Ticker, Date, atr, CASE WHEN count(atr) OVER w = 20 THEN avg(atr) OVER w END AS m
  FROM a WINDOW w AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, CASE WHEN atr >= 1.5 * m THEN 1 ELSE 0 END AS ATR_Breakout_Flag FROM m
