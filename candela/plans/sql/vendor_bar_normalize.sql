-- Raw vendor rows typed row by row: unreadable numbers and dates become null.
SELECT code, CASE WHEN regexp_full_match(trade_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trade_day, '%Y-%m-%d')::DATE END AS Date,
  CASE WHEN regexp_full_match(open_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open_px AS DOUBLE) END AS Open, CASE WHEN regexp_full_match(high_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_px AS DOUBLE) END AS High, CASE WHEN regexp_full_match(low_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_px AS DOUBLE) END AS Low, CASE WHEN regexp_full_match(close_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_px AS DOUBLE) END AS Close,
  CASE WHEN regexp_full_match(close_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_px AS DOUBLE) END AS AdjClose, CASE WHEN regexp_full_match(volume_lots, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume_lots AS DOUBLE) END AS Volume, CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(amount AS DOUBLE) END AS Turnover, fetched_at
FROM vendor_bars
