-- Trading days with bars on which an index series has no usable close.
WITH days AS (SELECT Date, count(DISTINCT Ticker) AS n_tickers FROM prices GROUP BY Date),
syms AS (SELECT DISTINCT Symbol FROM index_levels),
ok AS (SELECT DISTINCT Symbol, Date FROM index_levels WHERE Close IS NOT NULL AND lower(Close::VARCHAR) NOT LIKE '%nan')
SELECT s.Symbol, d.Date, d.n_tickers
FROM syms s CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.Symbol = s.Symbol AND ok.Date = d.Date)
