"""Inputs that large tables and hand-written queries bring: part files, limits of their own, odd text."""

import os
from tillroll.operators.adhoc import run_select
from tillroll.plans import streams


def test_streams_read_a_folder_of_part_files(spark, sf0001, tmp_path):
    topic = spark.read.parquet(os.path.join(sf0001, "line_messages.parquet"))
    topic.repartition(3).write.parquet(str(tmp_path / "line_messages.parquet"))
    columns = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]
    parts = streams.ingest_message_stream(spark, str(tmp_path)).select(columns)
    whole = streams.ingest_message_stream(spark, sf0001).select(columns)
    assert parts.count() == whole.count() > 0 and parts.exceptAll(whole).isEmpty()
    assert streams.windowed_country_sales(spark, str(tmp_path)).count() > 0


def test_own_limits_are_kept(spark):
    spark.range(100).createOrReplaceTempView("hundred")
    for text, rows in [("select * from hundred", 20), ("select * from hundred limit 50 offset 5", 50),
                       ("select * from hundred order by id limit 50 -- fifty", 50), ("select * from hundred -- limit 5", 20),
                       ("with h as (select * from hundred limit 60) select * from h", 20)]:
        assert run_select(spark, text).count() == rows, text
