-- Listed tickers that yield no bar, with the reason.
WITH listed AS (
  SELECT DISTINCT Ticker, split_part(Ticker, '.', 1) AS code FROM universe
  WHERE Ticker IS NOT NULL AND (suffix(Ticker, '.SH') OR suffix(Ticker, '.SZ'))
),
bad AS (SELECT DISTINCT code FROM vendor_bars WHERE trade_day IS NOT NULL AND (CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END) IS NULL),
latest AS (
  SELECT code, trade_day,
    arg_max(struct_pack(o := open_px, h := high_px, l := low_px, c := close_px, v := volume_lots, t := amount), fetched_at) AS r
  FROM vendor_bars WHERE trade_day IS NOT NULL GROUP BY code, trade_day
),
bars AS (
  SELECT l.Ticker, CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END AS Date,
    CASE WHEN regexp_full_match(r.o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.o AS DOUBLE) END AS Open, CASE WHEN regexp_full_match(r.h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.h AS DOUBLE) END AS High, CASE WHEN regexp_full_match(r.l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.l AS DOUBLE) END AS Low, CASE WHEN regexp_full_match(r.c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.c AS DOUBLE) END AS Close,
    CASE WHEN regexp_full_match(r.c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.c AS DOUBLE) END AS AdjClose, CASE WHEN regexp_full_match(r.v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.v AS DOUBLE) END AS Volume, CASE WHEN regexp_full_match(r.t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.t AS DOUBLE) END AS Turnover
  FROM latest JOIN listed l USING (code)
  WHERE code NOT IN (SELECT code FROM bad)
),
made AS (SELECT DISTINCT Ticker FROM bars WHERE Date BETWEEN DATE '2019-01-01' AND current_date),
every AS (SELECT DISTINCT Ticker FROM universe WHERE Ticker IS NOT NULL)
SELECT e.Ticker, CASE WHEN e.Ticker IN (SELECT Ticker FROM listed) THEN 'failed' ELSE 'unsupported' END AS reason
FROM every e WHERE e.Ticker NOT IN (SELECT Ticker FROM made)
