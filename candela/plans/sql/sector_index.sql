-- Equal-weight average-price series per sector and trading day.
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
sectors AS (
  SELECT Ticker, Sector FROM (
    SELECT Ticker, Sector, row_number() OVER (PARTITION BY Ticker ORDER BY line_no DESC) AS rn
    FROM sector_map WHERE Ticker IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.Sector, b.Date, avg(b.Close) AS Sector_Close
FROM bars b JOIN sectors s USING (Ticker)
WHERE s.Sector IS NOT NULL
GROUP BY s.Sector, b.Date
