SELECT DISTINCT Country FROM ledger_lines WHERE Country IS NOT NULL ORDER BY Country
