WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, s AS (
  SELECT *, CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
                 WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS Season,
         CAST(round(UnitPrice * 10000) AS HUGEINT) AS price_units
  FROM tx
)
SELECT Season, COUNT(*) AS Transactions,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity,
       CAST((2 * SUM(price_units) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DOUBLE) / 100 AS AvgPrice,
       COUNT(DISTINCT StockCode) AS UniqueProducts
FROM s GROUP BY Season ORDER BY SUM(units) DESC, Season
