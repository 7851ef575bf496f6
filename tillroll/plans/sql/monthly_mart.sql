WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT strftime(ts, '%Y-%m') AS YearMonth, CAST(SUM(units) AS DOUBLE) / 10000 AS Revenue,
       CAST(SUM(Quantity) AS BIGINT) AS Qty
FROM tx GROUP BY 1 ORDER BY 1
