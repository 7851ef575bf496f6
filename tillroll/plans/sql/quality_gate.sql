WITH a AS (
  SELECT COUNT(*) AS n, max(ProcessedAt) AS latest,
         COUNT(*) FILTER (WHERE StockCode IS NULL) + COUNT(*) FILTER (WHERE InvoiceDate IS NULL)
           + COUNT(*) FILTER (WHERE Quantity IS NULL) + COUNT(*) FILTER (WHERE UnitPrice IS NULL) AS nulls
  FROM ledger_lines
), s AS (
  SELECT CASE WHEN string_agg(column_name || ' ' || data_type, ', ' ORDER BY column_index) =
                   'InvoiceNo VARCHAR, StockCode VARCHAR, Description VARCHAR, Quantity BIGINT, '
                   || 'InvoiceDate TIMESTAMP WITH TIME ZONE, UnitPrice DOUBLE, CustomerID VARCHAR, '
                   || 'Country VARCHAR, ProcessedAt TIMESTAMP WITH TIME ZONE'
              THEN 1.0 ELSE 0.0 END AS ok
  FROM duckdb_columns() WHERE table_name = 'ledger_lines'
), age AS (
  SELECT (epoch_us(TIMESTAMPTZ '2024-12-10 00:00:00+00') - epoch_us(latest)) / 3.6e9 AS hours FROM a
), c AS (
  SELECT 1 AS k, 'min_rows_warn' AS "Check", CAST(n AS DOUBLE) AS Observed, n > 100000 AS Passed FROM a
  UNION ALL SELECT 2, 'min_rows', CAST(n AS DOUBLE), n >= 500000 FROM a
  UNION ALL SELECT 3, 'freshness', hours, COALESCE(hours <= 24, false) FROM age
  UNION ALL SELECT 4, 'schema', ok, ok = 1.0 FROM s
  UNION ALL SELECT 5, 'nulls', CAST(nulls AS DOUBLE), nulls = 0 FROM a
)
SELECT "Check", Observed, Passed FROM c
UNION ALL
SELECT 'score', SUM(CAST(Passed AS INTEGER)) / 5.0, SUM(CAST(Passed AS INTEGER)) = 5 FROM c
