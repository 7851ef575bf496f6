WITH lines AS (
  SELECT *, timezone('UTC', InvoiceDate) AS moment, CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines
), slices AS (
  SELECT 'All Countries' AS CountryFilter, 'All' AS YearFilter, * FROM lines
  UNION ALL SELECT 'All Countries', strftime(moment, '%Y'), * FROM lines
  UNION ALL SELECT Country, 'All', * FROM lines WHERE Country IS NOT NULL
  UNION ALL SELECT Country, strftime(moment, '%Y'), * FROM lines WHERE Country IS NOT NULL
), items AS (
  SELECT *, 'daily' AS Panel, strftime(moment, '%Y-%m-%d') AS Item, NULL AS Detail FROM slices
  UNION ALL SELECT *, 'month', strftime(moment, '%Y-%m'), NULL FROM slices
  UNION ALL SELECT *, 'heatmap', dayname(moment), strftime(moment, '%H') FROM slices
  UNION ALL SELECT *, 'country', Country, NULL FROM slices
  UNION ALL SELECT *, 'product', StockCode, Description FROM slices
), sums AS (
  SELECT CountryFilter, YearFilter, Panel, Item, Detail, SUM(units) AS units, SUM(Quantity) AS Quantity, COUNT(*) AS Lines
  FROM items GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY CountryFilter, YearFilter, Panel
                               ORDER BY units DESC, Item NULLS LAST, Detail NULLS LAST) AS place,
         AVG(CAST(units AS DOUBLE) / 10000) OVER (PARTITION BY CountryFilter, YearFilter, Panel ORDER BY Item
                                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean
  FROM sums
)
SELECT CountryFilter, YearFilter, Panel, Item, Detail, CAST(units AS DOUBLE) / 10000 AS Revenue,
       CAST(Quantity AS BIGINT) AS Quantity, Lines, CASE WHEN Panel = 'daily' THEN mean END AS MA7
FROM placed
WHERE place <= CASE Panel WHEN 'country' THEN 15 WHEN 'product' THEN 10 ELSE 9223372036854775807 END
