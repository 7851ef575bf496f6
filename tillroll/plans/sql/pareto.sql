WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, p AS (SELECT StockCode, Description, SUM(units) AS u FROM tx GROUP BY 1, 2),
  c AS (SELECT *, row_number() OVER (ORDER BY u DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST) AS rn,
               SUM(u) OVER (ORDER BY u DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_above,
               SUM(u) OVER () AS total
        FROM p)
SELECT CAST(rn AS INTEGER) AS Rank, StockCode, Description, CAST((u + 50) // 100 AS DOUBLE) / 100 AS Revenue,
       CAST((2 * 10000 * at_or_above + total) // (2 * total) AS DOUBLE) / 100 AS CumulativePct
FROM c WHERE rn <= 20 ORDER BY rn
