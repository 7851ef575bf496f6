SELECT metric, instance, max(timezone('UTC', ts)) AS ts, arg_max(value, ts) AS value
FROM metric_samples WHERE value IS NOT NULL GROUP BY 1, 2
