WITH tx AS (
  SELECT *, translate(StockCode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
         CAST(timezone('UTC', InvoiceDate) AS DATE) AS day,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), named AS (
  SELECT code, Description, row_number() OVER (PARTITION BY code ORDER BY COUNT(*) DESC, encode(Description)) AS place
  FROM tx WHERE Description IS NOT NULL GROUP BY code, Description
), written AS (
  SELECT code, COUNT(*) AS Spellings FROM (SELECT DISTINCT code, StockCode, Description FROM tx) GROUP BY code
)
SELECT tx.code AS StockCode, any_value(named.Description) AS Description, any_value(Spellings) AS Spellings,
       COUNT(*) AS Lines, CAST(SUM(Quantity) AS BIGINT) AS Quantity, CAST(SUM(units) AS DOUBLE) / 10000 AS Revenue,
       MIN(day) AS FirstSold, MAX(day) AS LastSold
FROM tx JOIN written ON written.code = tx.code LEFT JOIN named ON named.code = tx.code AND named.place = 1
GROUP BY tx.code
