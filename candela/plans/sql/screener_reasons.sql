-- Every reason of every row, one item per row, with its place in the list.
WITH lists AS (
  SELECT line_no, symbol, 'technical' AS kind, technical_reasons AS t FROM screener
  UNION ALL
  SELECT line_no, symbol, 'fundamental' AS kind, fundamental_reasons AS t FROM screener
),
parts AS (
  SELECT line_no, symbol, kind, string_split(regexp_replace(coalesce(t, ''), '[\[\]'']', '', 'g'), ',') AS items FROM lists
)
SELECT line_no, kind, (i - 1)::INTEGER AS pos, symbol,
  regexp_replace(items[i], '^[\s\x{00A0}\x{2000}-\x{200B}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{2000}-\x{200B}\x{3000}\x{FEFF}]+$', '', 'g') AS item
FROM parts, generate_series(1, len(items)) AS g(i)
