WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, m AS (SELECT strftime(ts, '%Y-%m') AS MonthStr, SUM(units) AS u, COUNT(DISTINCT InvoiceNo) AS TotalInvoices,
               COUNT(DISTINCT CustomerID) AS UniqueCustomers FROM tx GROUP BY 1),
  g AS (SELECT *, lag(u) OVER (ORDER BY MonthStr) AS p FROM m)
SELECT MonthStr, CAST((u + 50) // 100 AS DOUBLE) / 100 AS TotalRevenue, TotalInvoices, UniqueCustomers,
       CAST((p + 50) // 100 AS DOUBLE) / 100 AS PrevMonthRevenue,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE sign(u - p) * CAST((2 * 10000 * abs(u - p) + p) // (2 * p) AS DOUBLE) / 100 END AS GrowthPct
FROM g ORDER BY MonthStr
