WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT request_id, endpoint, timezone('UTC', ts) AS ts,
       COUNT(latency_s) OVER w AS Requests, AVG(latency_s) OVER w AS MeanLatency
FROM r
WINDOW w AS (PARTITION BY endpoint ORDER BY epoch_us(ts) RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW)
