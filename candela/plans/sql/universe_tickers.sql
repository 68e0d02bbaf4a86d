-- Distinct non-null tickers of the ticker list.
SELECT DISTINCT Ticker FROM universe WHERE Ticker IS NOT NULL
