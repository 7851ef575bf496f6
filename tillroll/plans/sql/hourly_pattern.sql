WITH tx AS (
  SELECT *, timezone('UTC', InvoiceDate) AS ts,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
)
SELECT CAST(hour(ts) AS INTEGER) AS Hour, COUNT(*) AS Transactions,
       CAST((SUM(units) + 50) // 100 AS DOUBLE) / 100 AS Revenue,
       CAST((200 * SUM(CAST(Quantity AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS AvgQuantity
FROM tx GROUP BY 1 ORDER BY 1
