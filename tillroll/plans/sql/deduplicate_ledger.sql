SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       MIN(ProcessedAt) AS ProcessedAt, COUNT(*) AS Copies
FROM ledger_lines GROUP BY ALL
