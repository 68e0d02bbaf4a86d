-- Index 399952 labelled MKT500: latest landing per trade_day from 2019-01-01.
WITH latest AS (
  SELECT trade_day, arg_max(close_px, fetched_at) AS close_px
  FROM index_quotes WHERE code = '399952' AND trade_day IS NOT NULL GROUP BY trade_day
)
SELECT 'MKT500' AS Symbol, CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END AS Date, CASE WHEN regexp_full_match(close_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_px AS DOUBLE) END AS Close
FROM latest WHERE (CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END) >= DATE '2019-01-01'
