WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT strftime(ts, '%Y-%m') AS MonthStr, CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS Revenue,
       COUNT(DISTINCT InvoiceNo) AS Invoices,
       CAST((2 * SUM(units) + 100 * COUNT(DISTINCT InvoiceNo)) // (200 * COUNT(DISTINCT InvoiceNo)) AS DOUBLE) / 100
         AS AvgOrderValue
FROM tx GROUP BY 1 ORDER BY 1
