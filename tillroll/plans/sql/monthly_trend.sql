WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS MonthlyRevenue,
       CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, COUNT(DISTINCT InvoiceNo) AS Invoices
FROM tx GROUP BY 1, 2 ORDER BY 1, 2
