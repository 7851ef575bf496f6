WITH c AS (
  SELECT 0 AS pos, 'Invoice' AS name, COUNT(*) - COUNT(Invoice) AS nulls, COUNT(*) AS n FROM invoice_lines
  UNION ALL SELECT 1, 'StockCode', COUNT(*) - COUNT(StockCode), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 2, 'Description', COUNT(*) - COUNT(Description), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 3, 'Quantity', COUNT(*) - COUNT(Quantity), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 4, 'InvoiceDate', COUNT(*) - COUNT(InvoiceDate), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 5, 'Price', COUNT(*) - COUNT(Price), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 6, 'Customer_ID', COUNT(*) - COUNT(Customer_ID), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 7, 'Country', COUNT(*) - COUNT(Country), COUNT(*) FROM invoice_lines
), worst AS (SELECT * FROM c ORDER BY nulls DESC, pos LIMIT 1),
  v AS (SELECT COUNT(*) FILTER (WHERE regexp_full_match(Quantity, '[+-]?[0-9]+')
                                  AND TRY_CAST(Quantity AS HUGEINT) <= 0) AS NonPositiveQuantity,
               COUNT(*) FILTER (WHERE regexp_full_match(Price, '[+-]?[0-9]+(\.[0-9]+)?')
                                  AND TRY_CAST(Price AS DOUBLE) <= 0) AS NonPositivePrice
        FROM invoice_lines)
SELECT CAST((2 * 10000 * nulls + n) // (2 * n) AS DOUBLE) / 100 AS MaxNullPct, name AS NullColumn,
       NonPositiveQuantity, NonPositivePrice
FROM worst, v
