WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
, d AS (SELECT StockCode, Country, CAST(ts AS DATE) AS Date, CAST(SUM(Quantity) AS BIGINT) AS DailyQty,
               CAST(SUM(units) AS DOUBLE) / 10000 AS DailyRevenue FROM tx GROUP BY 1, 2, 3)
SELECT StockCode, Country, Date, DailyQty, DailyRevenue,
       COALESCE(lag(DailyQty) OVER s, 0) AS PrevDayQty,
       COALESCE(lag(DailyRevenue) OVER s, 0.0) AS PrevDayRev,
       COALESCE(DailyQty - lag(DailyQty) OVER s, 0) AS QtyChange,
       AVG(DailyQty) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS Avg7DayQty
FROM d WHERE DailyQty > 0
WINDOW s AS (PARTITION BY StockCode, Country ORDER BY Date)
