WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CAST(year(ts) AS INTEGER) AS Year, CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS Revenue
FROM tx GROUP BY 1 ORDER BY 1
