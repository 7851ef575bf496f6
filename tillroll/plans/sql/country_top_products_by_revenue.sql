WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, p AS (SELECT Country, StockCode, Description, SUM(units) AS u FROM tx GROUP BY 1, 2, 3),
  r AS (SELECT *, rank() OVER (PARTITION BY Country ORDER BY u DESC) AS rk FROM p)
SELECT Country, StockCode, Description, CAST(u AS DOUBLE) / 10000 AS ProductRevenue, CAST(rk AS INTEGER) AS Rank
FROM r WHERE rk <= 5
