WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
  WHERE Country = 'France' AND year(timezone('UTC', InvoiceDate)) = 2024
)
, d AS (SELECT CAST(ts AS DATE) AS Date, SUM(units) AS u, COUNT(DISTINCT InvoiceNo) AS Invoices FROM tx GROUP BY 1)
SELECT Date, CAST(u AS DOUBLE) / 10000 AS Revenue, Invoices,
       CAST(SUM(u) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / COUNT(*) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 10000 AS MA7
FROM d ORDER BY Date
