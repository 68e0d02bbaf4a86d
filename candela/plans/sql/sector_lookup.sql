-- One sector per ticker: the sector of its last line.
WITH sectors AS (
  SELECT Ticker, Sector FROM (
    SELECT Ticker, Sector, row_number() OVER (PARTITION BY Ticker ORDER BY line_no DESC) AS rn
    FROM sector_map WHERE Ticker IS NOT NULL
  ) WHERE rn = 1
)
SELECT Ticker, Sector FROM sectors
