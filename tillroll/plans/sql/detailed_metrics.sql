WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), f AS (
  SELECT StockCode, Country, CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
         CAST(weekofyear(ts) AS INTEGER) AS WeekOfYear, CAST(isodow(ts) - 1 AS INTEGER) AS DayOfWeek,
         CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, CAST(SUM(CAST(round(UnitPrice * 10000) AS HUGEINT)) AS DOUBLE) / (COUNT(UnitPrice) * 10000.0) AS AvgUnitPrice,
         COUNT(DISTINCT InvoiceNo) AS NumInvoices
  FROM tx GROUP BY 1, 2, 3, 4, 5, 6 HAVING SUM(Quantity) > 0
), s AS (
  SELECT *, TotalQuantity AS Actual,
         CAST(greatest(1, floor(NumInvoices * (15.0 / greatest(AvgUnitPrice, 0.5))
              * CASE WHEN Month IN (11, 12) THEN 1.3 WHEN Month IN (6, 7) THEN 0.85 ELSE 1.0 END)) AS BIGINT)
           AS Predicted
  FROM f
), e AS (SELECT *, CAST(Actual AS DOUBLE) - CAST(Predicted AS DOUBLE) AS err FROM s)
SELECT sqrt(AVG(err * err)) AS RMSE, AVG(abs(err)) AS MAE,
       CASE WHEN var_pop(Actual) * COUNT(*) != 0 THEN 1 - SUM(err * err) / (var_pop(Actual) * COUNT(*)) END AS R2,
       AVG(abs(err) / greatest(CAST(Actual AS DOUBLE), 1.0)) * 100 AS MAPE,
       AVG(err) AS MeanResidual, stddev_samp(err) AS StdResidual
FROM e
