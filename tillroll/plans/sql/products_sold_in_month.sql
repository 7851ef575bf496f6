WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS Quantity
FROM tx WHERE month(ts) = 12 GROUP BY StockCode, Description
