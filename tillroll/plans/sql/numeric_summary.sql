WITH l AS (SELECT CAST(Quantity AS DOUBLE) AS q, UnitPrice AS p,
                  CAST(CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS DOUBLE) / 10000 AS r
           FROM ledger_lines)
SELECT 'Quantity' AS "Column", COUNT(q) AS "Count", AVG(q) AS Mean, stddev_samp(q) AS Std, min(q) AS "Min",
       quantile_cont(q, 0.25) AS P25, quantile_cont(q, 0.5) AS P50, quantile_cont(q, 0.75) AS P75, max(q) AS "Max"
FROM l
UNION ALL
SELECT 'UnitPrice', COUNT(p), AVG(p), stddev_samp(p), min(p), quantile_cont(p, 0.25), quantile_cont(p, 0.5),
       quantile_cont(p, 0.75), max(p) FROM l
UNION ALL
SELECT 'Revenue', COUNT(r), AVG(r), stddev_samp(r), min(r), quantile_cont(r, 0.25), quantile_cont(r, 0.5),
       quantile_cont(r, 0.75), max(r) FROM l
