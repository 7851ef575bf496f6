WITH sold AS (
  SELECT translate(StockCode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code, SUM(Quantity) AS sold
  FROM ledger_lines WHERE Quantity > 0 GROUP BY 1
), lots AS (
  SELECT *, translate(StockCode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
  FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts WHERE Quantity > 0)
), filled AS (
  SELECT lots.*, least(Quantity, SUM(Quantity) OVER (PARTITION BY lots.code ORDER BY received_at, receipt_id) - coalesce(sold, 0)) AS units
  FROM lots LEFT JOIN sold ON sold.code = lots.code
)
SELECT receipt_id, StockCode, received_at, CAST(units AS BIGINT) AS UnitsLeft, units * UnitCost AS StockValue,
       date_diff('day', CAST(timezone('UTC', received_at) AS DATE),
                 (SELECT MAX(CAST(timezone('UTC', InvoiceDate) AS DATE)) FROM ledger_lines)) AS AgeDays
FROM filled WHERE units > 0
