WITH c AS (
  SELECT 'Invoice' AS "Column", COUNT(*) - COUNT(Invoice) AS "Count", COUNT(*) AS n FROM invoice_lines
  UNION ALL SELECT 'StockCode', COUNT(*) - COUNT(StockCode), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'Description', COUNT(*) - COUNT(Description), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'Quantity', COUNT(*) - COUNT(Quantity), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'InvoiceDate', COUNT(*) - COUNT(InvoiceDate), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'Price', COUNT(*) - COUNT(Price), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'Customer_ID', COUNT(*) - COUNT(Customer_ID), COUNT(*) FROM invoice_lines
  UNION ALL SELECT 'Country', COUNT(*) - COUNT(Country), COUNT(*) FROM invoice_lines
)
SELECT "Column", "Count", CAST((2 * 10000 * "Count" + n) // (2 * n) AS DOUBLE) / 100 AS Pct
FROM c WHERE "Count" > 0
