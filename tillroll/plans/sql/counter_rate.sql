WITH s AS (SELECT DISTINCT ts, metric, instance, value FROM metric_samples
           WHERE ends_with(metric, '_total') AND value IS NOT NULL),
  d AS (SELECT *, value - lag(value) OVER (PARTITION BY metric, instance ORDER BY ts) AS delta FROM s),
  i AS (SELECT *, CASE WHEN delta IS NULL THEN 0 WHEN delta >= 0 AND NOT isnan(delta) THEN delta ELSE value END AS inc FROM d)
SELECT timezone('UTC', ts) AS ts, metric, instance,
       SUM(inc) OVER (PARTITION BY metric, instance ORDER BY epoch_us(ts)
                      RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) / 60 AS Rate
FROM i
