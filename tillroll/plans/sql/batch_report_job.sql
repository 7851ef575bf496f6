WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, c AS (
  SELECT Country, (SUM(units) + 50) // 100 AS cents, COUNT(DISTINCT InvoiceNo) AS TotalInvoices,
         COUNT(DISTINCT CustomerID) AS UniqueCustomers,
         CAST((2 * SUM(units) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 100 AS AvgOrderValue,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity
  FROM tx GROUP BY Country
)
SELECT Country, CAST(cents AS DOUBLE) / 100 AS TotalRevenue, TotalInvoices, UniqueCustomers, AvgOrderValue,
       TotalQuantity, CAST(rank() OVER (ORDER BY cents DESC) AS INTEGER) AS RevenueRank
FROM c
