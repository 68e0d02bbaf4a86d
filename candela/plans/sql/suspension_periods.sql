-- Trading days without a bar, for each ticker from its first bar on, joined to unbroken runs.
WITH closes AS (
  SELECT Ticker, Date, max(CASE WHEN lower(Close::VARCHAR) LIKE '%nan' THEN NULL ELSE Close END) AS Close
  FROM prices WHERE Ticker IS NOT NULL AND Date IS NOT NULL GROUP BY Ticker, Date
),
days AS (SELECT Date, row_number() OVER (ORDER BY Date) AS day FROM (SELECT DISTINCT Date FROM closes)),
starts AS (SELECT Ticker, min(Date) AS first_bar FROM closes GROUP BY Ticker),
missing AS (
  SELECT s.Ticker, d.Date, d.day - row_number() OVER (PARTITION BY s.Ticker ORDER BY d.Date) AS run
  FROM starts s JOIN days d ON d.Date > s.first_bar
  WHERE NOT EXISTS (SELECT 1 FROM closes c WHERE c.Ticker = s.Ticker AND c.Date = d.Date)
),
runs AS (SELECT Ticker, min(Date) AS first_day, max(Date) AS last_day, count(*) AS n_days FROM missing GROUP BY Ticker, run)
SELECT r.Ticker, r.first_day, r.last_day, r.n_days, later.Date AS resume_date, later.Close / nullif(earlier.Close, 0) - 1 AS price_change
FROM runs r
ASOF JOIN closes earlier ON earlier.Ticker = r.Ticker AND earlier.Date < r.first_day
ASOF LEFT JOIN closes later ON later.Ticker = r.Ticker AND later.Date > r.last_day
