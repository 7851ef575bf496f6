WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, p AS (SELECT Country, StockCode, Description, CAST(SUM(Quantity) AS BIGINT) AS TotalQty FROM tx GROUP BY 1, 2, 3),
  r AS (SELECT *, CAST(rank() OVER (PARTITION BY Country ORDER BY TotalQty DESC) AS INTEGER) AS ProductRank FROM p)
SELECT Country, StockCode, Description, TotalQty, ProductRank
FROM r WHERE ProductRank <= 3
ORDER BY Country ASC NULLS LAST, ProductRank, StockCode ASC NULLS LAST, Description ASC NULLS LAST
LIMIT 30
