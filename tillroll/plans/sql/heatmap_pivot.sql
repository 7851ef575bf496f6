WITH tx AS (
  SELECT timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), c AS (SELECT isodow(ts) - 1 AS d, hour(ts) AS h, SUM(units) AS u FROM tx GROUP BY 1, 2)
SELECT CAST(g.d AS INTEGER) AS DayOfWeek, dayname(DATE '2024-01-01' + CAST(g.d AS INTEGER)) AS DayName,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 0) AS DOUBLE) / 10000, 0.0) AS h00,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 1) AS DOUBLE) / 10000, 0.0) AS h01,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 2) AS DOUBLE) / 10000, 0.0) AS h02,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 3) AS DOUBLE) / 10000, 0.0) AS h03,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 4) AS DOUBLE) / 10000, 0.0) AS h04,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 5) AS DOUBLE) / 10000, 0.0) AS h05,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 6) AS DOUBLE) / 10000, 0.0) AS h06,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 7) AS DOUBLE) / 10000, 0.0) AS h07,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 8) AS DOUBLE) / 10000, 0.0) AS h08,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 9) AS DOUBLE) / 10000, 0.0) AS h09,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 10) AS DOUBLE) / 10000, 0.0) AS h10,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 11) AS DOUBLE) / 10000, 0.0) AS h11,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 12) AS DOUBLE) / 10000, 0.0) AS h12,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 13) AS DOUBLE) / 10000, 0.0) AS h13,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 14) AS DOUBLE) / 10000, 0.0) AS h14,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 15) AS DOUBLE) / 10000, 0.0) AS h15,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 16) AS DOUBLE) / 10000, 0.0) AS h16,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 17) AS DOUBLE) / 10000, 0.0) AS h17,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 18) AS DOUBLE) / 10000, 0.0) AS h18,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 19) AS DOUBLE) / 10000, 0.0) AS h19,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 20) AS DOUBLE) / 10000, 0.0) AS h20,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 21) AS DOUBLE) / 10000, 0.0) AS h21,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 22) AS DOUBLE) / 10000, 0.0) AS h22,
       COALESCE(CAST(SUM(c.u) FILTER (WHERE c.h = 23) AS DOUBLE) / 10000, 0.0) AS h23
FROM range(7) AS g(d) LEFT JOIN c ON c.d = g.d
GROUP BY g.d
ORDER BY g.d
