SELECT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM line_messages
ORDER BY "offset", "partition"
LIMIT 500000
