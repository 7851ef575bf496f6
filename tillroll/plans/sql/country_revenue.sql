WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT Country, COUNT(*) AS TotalTransactions,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue,
       CAST((2 * SUM(units) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 100 AS AvgRevenue,
       COUNT(DISTINCT CustomerID) AS UniqueCustomers
FROM tx GROUP BY Country
ORDER BY SUM(units) DESC, Country ASC NULLS LAST
LIMIT 10
