-- Each listed ticker with its vendor code (text before the first dot of a .SH/.SZ ticker).
SELECT DISTINCT Ticker,
  CASE WHEN suffix(Ticker, '.SH') OR suffix(Ticker, '.SZ') THEN split_part(Ticker, '.', 1) END AS code
FROM universe WHERE Ticker IS NOT NULL
