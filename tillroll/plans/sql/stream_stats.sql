SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) AS window_start, "partition",
       COUNT(*) AS Messages, COUNT(*) / 60.0 AS PerSecond
FROM line_messages GROUP BY 1, 2
