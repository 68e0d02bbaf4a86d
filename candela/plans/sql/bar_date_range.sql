-- Landed rows of listed tickers with a valid trade_day in 2021, repeats kept.
WITH listed AS (
  SELECT DISTINCT Ticker, split_part(Ticker, '.', 1) AS code FROM universe
  WHERE Ticker IS NOT NULL AND (suffix(Ticker, '.SH') OR suffix(Ticker, '.SZ'))
)
SELECT l.Ticker, v.code, v.trade_day, v.open_px, v.close_px, v.high_px, v.low_px, v.volume_lots, v.amount,
  v.amplitude_pct, v.change_pct, v.change_amt, v.turnover_rate_pct, v.fetched_at
FROM vendor_bars v JOIN listed l USING (code)
WHERE (CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END) BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
