WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, g AS (
  SELECT StockCode, Country, CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
         CAST(weekofyear(ts) AS INTEGER) AS WeekOfYear, CAST(isodow(ts) - 1 AS INTEGER) AS DayOfWeek,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(units) AS DOUBLE) / 10000 AS TotalRevenue,
         CAST(SUM(CAST(round(UnitPrice * 10000) AS HUGEINT)) AS DOUBLE) / (COUNT(UnitPrice) * 10000.0) AS AvgUnitPrice, COUNT(DISTINCT InvoiceNo) AS NumInvoices,
         COUNT(DISTINCT CustomerID) AS UniqueCustomers,
         arg_min(Description, (ts, Description)) FILTER (WHERE Description IS NOT NULL) AS Description
  FROM tx GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT * FROM g WHERE TotalQuantity > 0
