-- Listed tickers whose latest ingested bar lags the newest trading day of the feed, or that have no bar, with the number of days missed.
WITH listed AS (
  SELECT DISTINCT Ticker, split_part(Ticker, '.', 1) AS code FROM universe
  WHERE Ticker IS NOT NULL AND (suffix(Ticker, '.SH') OR suffix(Ticker, '.SZ'))
),
bad AS (
  SELECT DISTINCT code FROM vendor_bars
  WHERE trade_day IS NOT NULL
    AND (CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END) IS NULL
),
bars AS (
  SELECT DISTINCT l.Ticker, try_strptime(v.trade_day, '%Y-%m-%d')::DATE AS Date
  FROM vendor_bars v JOIN listed l USING (code)
  WHERE v.trade_day IS NOT NULL AND regexp_full_match(v.trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND v.code NOT IN (SELECT code FROM bad)
),
b AS (SELECT * FROM bars WHERE Date BETWEEN DATE '2019-01-01' AND current_date),
latest AS (SELECT Ticker, max(Date) AS last_date FROM b GROUP BY Ticker),
newest AS (SELECT max(Date) AS feed_last_date FROM b)
SELECT t.Ticker, l.last_date, n.feed_last_date,
  (SELECT count(DISTINCT Date) FROM b WHERE l.last_date IS NULL OR b.Date > l.last_date)::INTEGER AS missing_days
FROM (SELECT DISTINCT Ticker FROM listed) t LEFT JOIN latest l USING (Ticker), newest n
WHERE l.last_date IS NULL OR l.last_date < n.feed_last_date
