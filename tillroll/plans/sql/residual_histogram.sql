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
, st AS (SELECT min(err) AS lo, max(err) AS hi, (max(err) - min(err)) / 50 AS w, AVG(err) AS m, stddev_pop(err) AS sd
         FROM e),
  b AS (SELECT CASE WHEN st.w = 0 THEN 0 ELSE least(CAST(floor((err - st.lo) / st.w) AS INTEGER), 49) END AS Bin,
               COUNT(*) AS c
        FROM e, st GROUP BY 1)
SELECT CAST(g.Bin AS INTEGER) AS Bin, st.lo + g.Bin * st.w AS BinStart, st.lo + (g.Bin + 1) * st.w AS BinEnd,
       COALESCE(b.c, 0) AS "Count", st.m AS Mean, st.sd AS StdPop
FROM range(50) AS g(Bin) CROSS JOIN st LEFT JOIN b ON b.Bin = g.Bin
