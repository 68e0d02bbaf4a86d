-- Close above MA200 and MA50, RSI at or above 48 and volume ratio at or above 1.2.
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
d AS (SELECT *, Close - lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS d FROM bars),
x AS (
  SELECT Ticker, Date, Close, Volume,
    CASE WHEN count(Close) OVER w50 = 50 THEN avg(Close) OVER w50 END AS ma50,
    CASE WHEN count(Close) OVER w200 = 200 THEN avg(Close) OVER w200 END AS ma200,
    CASE WHEN count(Volume) OVER w20 = 20 THEN avg(Volume) OVER w20 END AS av,
    CASE WHEN count(d) OVER w14 = 14 THEN avg(greatest(d, 0)) OVER w14 END AS up,
    CASE WHEN count(d) OVER w14 = 14 THEN avg(greatest(-d, 0)) OVER w14 END AS down
  FROM d
  WINDOW w14 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date,
  CASE WHEN Close > ma200 AND Close > ma50 AND 100 - 100 / (1 + up / NULLIF(down, 0)) >= 48
            AND Volume / NULLIF(av, 0) >= 1.2 THEN 1 ELSE 0 END AS Tech_Confirm
FROM x
