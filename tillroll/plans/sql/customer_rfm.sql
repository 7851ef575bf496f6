WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CustomerID, COUNT(DISTINCT InvoiceNo) AS Frequency,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS MonetaryValue,
       max(ts) AS LastPurchase, min(ts) AS FirstPurchase,
       CAST((2 * SUM(units) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 100 AS AvgOrderValue
FROM tx WHERE CustomerID IS NOT NULL GROUP BY CustomerID
ORDER BY SUM(units) DESC, CustomerID LIMIT 15
