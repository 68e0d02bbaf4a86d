-- Return-on-equity and drawdown grades on the percent values.
WITH scan AS (
  SELECT line_no, symbol, name,
    coalesce(TRY_CAST(regexp_extract(current_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS current_price, coalesce(TRY_CAST(regexp_extract(rsi, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS rsi, coalesce(TRY_CAST(regexp_extract(pe_ratio, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS pe_ratio,
    coalesce(TRY_CAST(regexp_extract(pb_ratio, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS pb_ratio, coalesce(TRY_CAST(regexp_extract(roe, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS roe, coalesce(TRY_CAST(regexp_extract(max_drawdown, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS max_drawdown,
    coalesce(TRY_CAST(regexp_extract(technical_score, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS technical_score, coalesce(TRY_CAST(regexp_extract(fundamental_score, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS fundamental_score,
    coalesce(TRY_CAST(regexp_extract(total_score, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS total_score, technical_reasons, fundamental_reasons
  FROM screener
)
SELECT line_no, symbol, roe * 100 AS roe_pct, max_drawdown * 100 AS drawdown_pct,
  CASE WHEN roe * 100 > 15 THEN '优秀' WHEN roe * 100 > 10 THEN '良好' ELSE '一般' END AS roe_signal,
  CASE WHEN max_drawdown * 100 < -50 THEN '深度回撤' WHEN max_drawdown * 100 < -30 THEN '中度回撤' ELSE '轻微回撤' END AS drawdown_signal
FROM scan
