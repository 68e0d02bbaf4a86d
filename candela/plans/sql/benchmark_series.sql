-- One index series (MKT300) as (Date, Bench_Close), identical rows once, NaN read as null.
SELECT DISTINCT Date, CASE WHEN lower(Close::VARCHAR) LIKE '%nan' THEN NULL ELSE Close END AS Bench_Close
FROM index_levels WHERE Symbol = 'MKT300'
