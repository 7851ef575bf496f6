WITH m AS (SELECT decode(value) AS v, partition, "offset", timestamp FROM line_messages),
  j AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v, partition, "offset", timestamp FROM m
  ), p AS (
    SELECT partition, "offset", timestamp,
           CASE WHEN json_type(v, '$.Quantity') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(v, '$.Quantity') AS BIGINT) END AS Quantity,
           CASE WHEN json_type(v, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(v, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.InvoiceDate'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(v, '$.InvoiceDate'), '%Y-%m-%d %H:%M:%S') END AS InvoiceDate,
           json_extract_string(v, '$.Country') AS Country
    FROM j
  ), w AS (
    SELECT *, MAX(InvoiceDate) OVER (ORDER BY timestamp, partition, "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS Watermark
    FROM p
  )
SELECT partition, "offset", InvoiceDate, Country,
       CAST(CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS DOUBLE) / 10000 AS Revenue, Watermark
FROM w WHERE InvoiceDate < Watermark
