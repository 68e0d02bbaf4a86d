-- 20-bar return over the MKT300 index, along the ticker's own bars.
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
bench AS (SELECT DISTINCT Date, CASE WHEN lower(Close::VARCHAR) LIKE '%nan' THEN NULL ELSE Close END AS Bench_Close FROM index_levels WHERE Symbol = 'MKT300'),
f AS (
  SELECT b.Ticker, b.Date, x.Bench_Close,
    last_value(b.Close IGNORE NULLS) OVER w AS fc, last_value(x.Bench_Close IGNORE NULLS) OVER w AS fb
  FROM bars b LEFT JOIN bench x USING (Date)
  WINDOW w AS (PARTITION BY b.Ticker ORDER BY b.Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT Ticker, Date, Bench_Close,
  (fc / NULLIF(lag(fc, 20) OVER o, 0) - 1) - (fb / NULLIF(lag(fb, 20) OVER o, 0) - 1) AS RelToBenchmark20D
FROM f WINDOW o AS (PARTITION BY Ticker ORDER BY Date)
