WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS TotalQty,
       CAST(SUM(units) AS DOUBLE) / 10000 AS TotalRevenue
FROM tx GROUP BY StockCode, Description
ORDER BY SUM(units) DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST
LIMIT 20
