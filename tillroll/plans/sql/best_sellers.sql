WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS TotalQtySold,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue, COUNT(DISTINCT CustomerID) AS BuyerCount
FROM tx GROUP BY StockCode, Description
ORDER BY SUM(Quantity) DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST
LIMIT 15
