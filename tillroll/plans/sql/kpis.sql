WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, c AS (SELECT Country, SUM(units) AS u FROM tx WHERE Country IS NOT NULL GROUP BY Country),
  t AS (SELECT COALESCE(SUM(units), 0) AS u, COUNT(DISTINCT InvoiceNo) AS Invoices,
               COUNT(DISTINCT CustomerID) AS Customers, COUNT(DISTINCT StockCode) AS Products,
               COUNT(DISTINCT Country) AS Countries FROM tx)
SELECT CAST((u + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue, Invoices, Customers, Products, Countries,
       CAST((2 * u + 100 * greatest(Invoices, 1)) // (200 * greatest(Invoices, 1)) AS DOUBLE) / 100 AS AvgOrderValue,
       COALESCE((SELECT Country FROM c ORDER BY u DESC, Country LIMIT 1), 'N/A') AS TopCountry
FROM t
