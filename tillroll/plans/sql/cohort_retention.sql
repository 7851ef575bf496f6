WITH tx AS (
  SELECT CustomerID, date_trunc('month', timezone('UTC', InvoiceDate)) AS month,
         CAST(Quantity AS HUGEINT) * CAST(round(UnitPrice * 10000) AS HUGEINT) AS units
  FROM ledger_lines WHERE CustomerID IS NOT NULL
), firsts AS (SELECT CustomerID, min(month) AS first FROM tx GROUP BY CustomerID),
  sizes AS (SELECT first, COUNT(*) AS size FROM firsts GROUP BY first),
  sales AS (SELECT first, month, COUNT(DISTINCT CustomerID) AS n, SUM(units) AS units
            FROM tx JOIN firsts USING (CustomerID) GROUP BY first, month),
  months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM tx)
SELECT strftime(first, '%Y-%m') AS Cohort, date_diff('month', first, month) AS MonthsSince, size AS CohortSize,
       coalesce(n, 0) AS Customers, coalesce(n, 0) / size AS Retention, coalesce(CAST(units AS DOUBLE) / 10000, 0) AS Revenue
FROM sizes JOIN months ON month >= first LEFT JOIN sales USING (first, month)
