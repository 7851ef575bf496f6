WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT Country, CAST(SUM(units) AS DOUBLE) / 10000 AS TotalRevenue, COUNT(InvoiceNo) AS Transactions,
       COUNT(DISTINCT CustomerID) AS Customers
FROM tx GROUP BY Country
ORDER BY SUM(units) DESC, Country ASC NULLS LAST
LIMIT 15
