WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT dayname(ts) AS DayOfWeek, COUNT(*) AS Transactions,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue,
       CAST((2 * SUM(units) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 100 AS AvgRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
FROM tx GROUP BY 1 ORDER BY SUM(units) DESC, 1
