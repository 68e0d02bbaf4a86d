-- (Ticker, Date) keys with more than one row, with their row and distinct-row counts.
WITH copies AS (
  SELECT Ticker, Date, Open, High, Low, Close, AdjClose, Volume, Turnover, count(*) AS c
  FROM prices GROUP BY ALL
)
SELECT Ticker, Date, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct
FROM copies GROUP BY Ticker, Date HAVING sum(c) > 1
