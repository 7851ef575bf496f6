WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT min(ts) AS FirstDate, max(ts) AS LastDate, COUNT(*) AS Rows,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS Revenue, COUNT(DISTINCT InvoiceNo) AS Invoices,
       COUNT(DISTINCT StockCode) AS Products, COUNT(DISTINCT CustomerID) AS Customers,
       COUNT(DISTINCT Country) AS Countries,
       CAST((2 * SUM(units) + 100 * COUNT(DISTINCT InvoiceNo)) // (200 * COUNT(DISTINCT InvoiceNo)) AS DOUBLE) / 100
         AS RevenuePerInvoice
FROM tx
