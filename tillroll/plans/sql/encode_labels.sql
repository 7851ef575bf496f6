WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), f AS (
  SELECT StockCode, Country, CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
         CAST(weekofyear(ts) AS INTEGER) AS WeekOfYear, CAST(isodow(ts) - 1 AS INTEGER) AS DayOfWeek,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(CAST(round(UnitPrice * 10000) AS HUGEINT)) AS DOUBLE) / (COUNT(UnitPrice) * 10000.0) AS AvgUnitPrice,
         COUNT(DISTINCT InvoiceNo) AS NumInvoices
  FROM tx GROUP BY 1, 2, 3, 4, 5, 6 HAVING SUM(Quantity) > 0
)
SELECT 'StockCode' AS "Column", Label, CAST(row_number() OVER (ORDER BY Label) - 1 AS INTEGER) AS "Index"
FROM (SELECT DISTINCT StockCode AS Label FROM f WHERE StockCode IS NOT NULL)
UNION ALL
SELECT 'Country', Label, CAST(row_number() OVER (ORDER BY Label) - 1 AS INTEGER)
FROM (SELECT DISTINCT Country AS Label FROM f WHERE Country IS NOT NULL)
UNION ALL
SELECT 'Country', NULL, CAST(COUNT(DISTINCT Country) AS INTEGER) FROM f
