WITH s AS (SELECT scenario_id, Month, DayOfWeek, COALESCE(AvgUnitPrice, 3.75) AS AvgUnitPrice,
                  CAST(COALESCE(NumInvoices, 5) AS INTEGER) AS NumInvoices FROM demand_scenarios)
SELECT scenario_id, Month, DayOfWeek, AvgUnitPrice, NumInvoices,
       CAST(greatest(1, floor(NumInvoices * (15.0 / greatest(AvgUnitPrice, 0.5))
            * CASE WHEN Month IN (11, 12) THEN 1.3 WHEN Month IN (6, 7) THEN 0.85 ELSE 1.0 END)) AS BIGINT) AS Demand
FROM s
