WITH m AS (SELECT decode(value) AS v FROM line_messages),
  j AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM m
  ), p AS (
    SELECT json_extract_string(v, '$.InvoiceNo') AS InvoiceNo,
           CASE WHEN json_type(v, '$.Quantity') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.Quantity') AS BIGINT) END AS Quantity,
           CASE WHEN json_type(v, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(v, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.InvoiceDate'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(v, '$.InvoiceDate'), '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN json_type(v, '$.CustomerID') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND regexp_full_match(json_extract(v, '$.CustomerID')::VARCHAR, '[0-9]+(\.0)?')
                THEN regexp_extract(json_extract(v, '$.CustomerID')::VARCHAR, '^([0-9]+)', 1) END AS CustomerID,
           json_extract_string(v, '$.Country') AS Country
    FROM j
  ), u AS (
    SELECT *, CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units FROM p
    WHERE ts IS NOT NULL
  ), g AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, Country, COALESCE(SUM(units), 0) AS s,
           COUNT(InvoiceNo) AS TransactionCount, COUNT(DISTINCT CustomerID) AS UniqueCustomers
    FROM u GROUP BY 1, 2
  )
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, Country,
       sign(s) * CAST((abs(s) + 50) // 100 AS DOUBLE) / 100 AS HourlyRevenue, TransactionCount, UniqueCustomers
FROM g
