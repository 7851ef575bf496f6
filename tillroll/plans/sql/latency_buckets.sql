WITH r AS (SELECT DISTINCT ON (request_id) request_id, latency_s FROM request_log)
SELECT b.Bound, COUNT(r.latency_s) FILTER (WHERE r.latency_s <= b.Bound) AS Count
FROM (VALUES (0.01), (0.05), (0.1), (0.25), (0.5), (1.0), ('Infinity'::DOUBLE)) AS b(Bound)
CROSS JOIN r GROUP BY b.Bound
