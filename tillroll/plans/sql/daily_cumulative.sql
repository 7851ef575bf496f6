WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, d AS (SELECT CAST(ts AS DATE) AS Date, SUM(units) AS u FROM tx GROUP BY 1)
SELECT Date, CAST(u AS DOUBLE) / 10000 AS DailyRevenue,
       CAST(SUM(u) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / COUNT(*) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 10000 AS MA_7day,
       CAST(SUM(u) OVER (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 10000
         AS CumulativeRevenue
FROM d ORDER BY Date
