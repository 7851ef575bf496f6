WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, m AS (SELECT CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
               (SUM(units) + 50) // 100 AS cents, CAST(SUM(Quantity) AS BIGINT) AS Quantity,
               COUNT(DISTINCT InvoiceNo) AS Invoices FROM tx GROUP BY 1, 2),
  g AS (SELECT *, lag(cents) OVER (ORDER BY Year, Month) AS p FROM m)
SELECT Year, Month, CAST(cents AS DOUBLE) / 100 AS Revenue, Quantity, Invoices,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE sign(cents - p) * CAST((2 * 10000 * abs(cents - p) + p) // (2 * p) AS DOUBLE) / 100 END AS GrowthPct
FROM g ORDER BY Year, Month
