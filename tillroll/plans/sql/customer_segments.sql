WITH tx AS (
  SELECT *, CAST(timezone('UTC', InvoiceDate) AS DATE) AS day,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), c AS (
  SELECT CustomerID, (SELECT max(day) FROM tx) - max(day) AS days, COUNT(DISTINCT InvoiceNo) AS n, SUM(units) AS units
  FROM tx WHERE CustomerID IS NOT NULL GROUP BY CustomerID
), s AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // COUNT(*) OVER () AS R,
         1 + 5 * (rank() OVER (ORDER BY n) - 1) // COUNT(*) OVER () AS F,
         1 + 5 * (rank() OVER (ORDER BY units) - 1) // COUNT(*) OVER () AS M
  FROM c
)
SELECT CustomerID, days AS RecencyDays, n AS Frequency, CAST(units AS DOUBLE) / 10000 AS Monetary, R, F, M,
       CASE WHEN least(R, F, M) >= 4 THEN 'Champions' WHEN least(R, F) >= 3 THEN 'Loyal' WHEN R >= 3 THEN 'Recent'
            WHEN F >= 3 THEN 'At risk' ELSE 'Lost' END AS Segment
FROM s
