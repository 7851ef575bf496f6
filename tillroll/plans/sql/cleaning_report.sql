WITH r AS (
  SELECT COUNT(*) AS before,
         COUNT(*) FILTER (WHERE regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                            AND regexp_full_match(Quantity, '[+-]?[0-9]+') AND TRY_CAST(Quantity AS HUGEINT) > 0
                            AND regexp_full_match(Price, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(Price AS DOUBLE) > 0
                            AND regexp_full_match(Customer_ID, '[0-9]+(\.0)?')) AS after
  FROM invoice_lines
)
SELECT before AS RowsBefore, after AS RowsAfter, before - after AS RowsRemoved,
       CAST((2 * 10000 * (before - after) + before) // (2 * before) AS DOUBLE) / 100 AS PctRemoved
FROM r
