WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, d AS (SELECT CAST(ts AS DATE) AS Date, (SUM(units) + 50) // 100 AS cents, COUNT(DISTINCT InvoiceNo) AS inv
        FROM tx GROUP BY 1),
  w AS (SELECT Date, cents, inv,
               SUM(cents) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sc,
               SUM(inv) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS si,
               COUNT(*) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS k
        FROM d)
SELECT Date, CAST(cents AS DOUBLE) / 100 AS DailyRevenue, inv AS DailyInvoices,
       CAST((2 * sc + k) // (2 * k) AS DOUBLE) / 100 AS MA7_Revenue,
       CAST((200 * si + k) // (2 * k) AS DOUBLE) / 100 AS MA7_Invoices
FROM w ORDER BY Date
