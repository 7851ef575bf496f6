SELECT InvoiceNo, StockCode, timezone('UTC', InvoiceDate) AS InvoiceDate,
       CAST(hour(timezone('UTC', InvoiceDate)) AS INTEGER) AS Hour,
       CAST(isodow(timezone('UTC', InvoiceDate)) - 1 AS INTEGER) AS DayOfWeek,
       dayname(timezone('UTC', InvoiceDate)) AS DayName,
       CAST(month(timezone('UTC', InvoiceDate)) AS INTEGER) AS Month,
       CAST(year(timezone('UTC', InvoiceDate)) AS INTEGER) AS Year,
       CAST(weekofyear(timezone('UTC', InvoiceDate)) AS INTEGER) AS WeekOfYear,
       CAST(timezone('UTC', InvoiceDate) AS DATE) AS Date,
       strftime(timezone('UTC', InvoiceDate), '%Y-%m') AS MonthStr
FROM ledger_lines
