WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CAST(hour(ts) AS INTEGER) AS Hour, CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS Revenue,
       COUNT(*) AS Transactions
FROM tx GROUP BY 1 ORDER BY SUM(units) DESC, 1 LIMIT 1
