WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT dayname(ts) AS DayName, CAST(hour(ts) AS INTEGER) AS Hour, CAST(SUM(units) AS DOUBLE) / 10000 AS Revenue,
       CAST(SUM(Quantity) AS BIGINT) AS Quantity, COUNT(*) AS Lines
FROM tx GROUP BY 1, 2
