WITH sold AS (
  SELECT upper(StockCode) AS StockCode, InvoiceDate, Quantity,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), received AS (
  SELECT upper(StockCode) AS StockCode, received_at, CAST(round(arg_max(UnitCost, receipt_id) * 10000) AS HUGEINT) AS cost
  FROM stock_receipts WHERE UnitCost IS NOT NULL GROUP BY 1, 2
), costed AS (
  SELECT s.*, r.cost FROM sold s
  ASOF LEFT JOIN received r ON s.StockCode = r.StockCode AND s.InvoiceDate >= r.received_at
), sums AS (
  SELECT StockCode, strftime(timezone('UTC', InvoiceDate), '%Y-%m') AS Month,
         coalesce(SUM(units) FILTER (cost IS NOT NULL), 0) AS rev, coalesce(SUM(Quantity * cost), 0) AS spent,
         coalesce(SUM(units) FILTER (cost IS NULL), 0) AS other
  FROM costed GROUP BY 1, 2
)
SELECT StockCode, Month, CAST(rev AS DOUBLE) / 10000 AS Revenue, CAST(spent AS DOUBLE) / 10000 AS Cost,
       CAST(rev - spent AS DOUBLE) / 10000 AS Profit,
       CASE WHEN rev <> 0 THEN 100 * CAST(rev - spent AS DOUBLE) / CAST(rev AS DOUBLE) END AS MarginPct,
       CAST(other AS DOUBLE) / 10000 AS UncostedRevenue
FROM sums
