WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM ledger_lines),
  bought AS (SELECT StockCode, COUNT(*) AS n FROM items GROUP BY StockCode),
  pairs AS (
  SELECT a.StockCode AS ProductA, b.StockCode AS ProductB, COUNT(*) AS Together
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT ProductA, ProductB, Together, a.n AS InvoicesA, b.n AS InvoicesB,
       Together / (SELECT COUNT(DISTINCT InvoiceNo) FROM ledger_lines) AS Support,
       Together * (SELECT COUNT(DISTINCT InvoiceNo) FROM ledger_lines) / (a.n * b.n) AS Lift
FROM pairs JOIN bought a ON a.StockCode = ProductA JOIN bought b ON b.StockCode = ProductB
