WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CAST(ts AS DATE) AS Date, COUNT(*) AS Lines FROM tx GROUP BY 1 ORDER BY 1
