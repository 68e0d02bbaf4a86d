-- Tickers mapped to two or more distinct sectors, with the final (last-line) sector.
WITH sectors AS (
  SELECT Ticker, Sector FROM (
    SELECT Ticker, Sector, row_number() OVER (PARTITION BY Ticker ORDER BY line_no DESC) AS rn
    FROM sector_map WHERE Ticker IS NOT NULL
  ) WHERE rn = 1
)
SELECT m.Ticker, count(*) AS n_lines, count(DISTINCT m.Sector) AS n_sectors, any_value(s.Sector) AS final_sector
FROM sector_map m JOIN sectors s USING (Ticker)
WHERE m.Ticker IS NOT NULL
GROUP BY m.Ticker
HAVING count(DISTINCT m.Sector) >= 2
