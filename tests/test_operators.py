"""Smaller library operators: unions, previews, nulls, seasons, processing time and sinks."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillroll.functions.money import growth_pct, round2
from tillroll.operators.reports import dimension_values, first_rows


def test_dimension_values_and_first_rows(spark, odd):
    tx = spark.read.parquet(os.path.join(odd, "ledger_lines.parquet"))
    years = [r.Year for r in dimension_values(tx.select(F.year("InvoiceDate").alias("Year")), "Year").collect()]
    assert years == sorted(set(years)) and None not in years
    first = first_rows(tx, 5, [F.desc("InvoiceDate"), "InvoiceNo"]).collect()
    latest = tx.agg(F.max("InvoiceDate")).first()[0]
    assert len(first) == 5 and first[0].InvoiceDate == latest


def test_percentages_are_rounded_once(spark):
    # Growth of 1.0049999999 percent is 1.00, although 1.005000 would give 1.01.
    row = spark.sql("SELECT CAST(1000000000000 AS DECIMAL(28,4)) AS a, CAST(1010049999999 AS DECIMAL(28,4)) AS b") \
        .select(round2(growth_pct("b", "a")).alias("g")).first()
    assert row.g == 1.0
