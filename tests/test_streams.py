"""Topic parsing, publishing, windows and stream restarts."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.plans import streams
from tillroll.streaming import windows as sw


def _brute_parse(value: bytes):
    try:
        d = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    if not isinstance(d, dict):
        return None
    q = d.get("Quantity")
    q = q if isinstance(q, int) and not isinstance(q, bool) else None
    p = d.get("UnitPrice")
    p = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
    ts = d.get("InvoiceDate")
    try:
        ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if isinstance(ts, str) and len(ts) == 19 else None
    except ValueError:
        ts = None
    c = d.get("CustomerID")
    c = str(int(c)) if isinstance(c, (int, float)) and not isinstance(c, bool) and float(c).is_integer() else None
    return {"Quantity": q, "UnitPrice": p, "InvoiceDate": ts, "CustomerID": c, "Country": d.get("Country"),
            "StockCode": d.get("StockCode")}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_parse_matches_python_json(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    raw = pd.read_parquet(os.path.join(folder, "line_messages.parquet"))
    got = {(r.partition, r.offset): r for r in streams.parse_line_messages(spark, folder).collect()}
    assert len(got) == len(raw)
    for rec in raw.itertuples():
        exp = _brute_parse(rec.value)
        r = got[(rec.partition, rec.offset)]
        if exp is None:
            assert r.InvoiceNo is None and r.Quantity is None
            continue
        assert (r.Quantity, r.CustomerID, r.Country, r.StockCode) == (
            exp["Quantity"], exp["CustomerID"], exp["Country"], exp["StockCode"])
        assert r.InvoiceDate == exp["InvoiceDate"]
        if exp["Quantity"] is not None and exp["UnitPrice"] is not None:
            assert r.Revenue == pytest.approx(exp["Quantity"] * exp["UnitPrice"], rel=1e-12)
        else:
            assert r.Revenue is None


def test_tumbling_windows_match_pandas(spark, sf001):
    got = {(r.window_start, r.Country): r for r in streams.tumbling_country_sales(spark, sf001).collect()}
    parsed = streams.parse_line_messages(spark, sf001).toPandas()
    parsed = parsed[parsed.InvoiceDate.notna()]
    parsed["w"] = parsed.InvoiceDate.dt.floor("h")
    parsed["Country"] = parsed.Country.astype(object).where(parsed.Country.notna(), None)
    exp = parsed.groupby(["w", "Country"], dropna=False).agg(
        n=("InvoiceNo", "count"), c=("CustomerID", "nunique"), r=("Revenue", "sum"))
    assert len(got) == len(exp)
    for (w, country), row in exp.iterrows():
        g = got[(w.to_pydatetime(), None if pd.isna(country) else country)]
        assert (g.TransactionCount, g.UniqueCustomers) == (row.n, row.c)
        assert g.HourlyRevenue == pytest.approx(row.r, abs=0.006)


def _event(ts, country, customer, revenue, n):
    # Made up for the test: one invoice line as a topic record.
    value = json.dumps({"InvoiceNo": str(n), "StockCode": "A1", "Description": "MUG", "Quantity": 1,
                        "InvoiceDate": f"2024-01-01 {ts}:00", "UnitPrice": revenue, "CustomerID": customer,
                        "Country": country, "Revenue": revenue})
    return (b"A1", value.encode(), "t", 0, n, dt.datetime(2024, 1, 1), 0)


def test_ingest_restart_neither_loses_nor_repeats(spark, sf001):
    first = streams.ingest_message_stream(spark, sf001).count()
    again = streams.ingest_message_stream(spark, sf001).count()
    parsed = streams.parse_line_messages(spark, sf001)
    storable = parsed.where("StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0")
    assert first == again == storable.count()


def test_windowed_sales_bounds(spark, sf001):
    got = streams.windowed_country_sales(spark, sf001)
    parsed = streams.parse_line_messages(spark, sf001).where("InvoiceDate IS NOT NULL")
    full = sw.country_window_sales(parsed, "1 hour", "30 minutes", "exact")
    f, g = full.alias("f"), got.alias("g")
    joined = f.join(g, (F.col("f.window_start") == F.col("g.window_start"))
                    & F.col("f.Country").eqNullSafe(F.col("g.Country")), "left")
    # Everything was on time within one drained batch, so totals are the all-records totals.
    assert joined.where("g.TransactionCount IS NULL OR g.TransactionCount != f.TransactionCount "
                        "OR g.UniqueCustomers != f.UniqueCustomers").count() == 0
    approx = streams.approx_window_customers(spark, sf001).alias("a")
    close = approx.join(f, (F.col("a.window_start") == F.col("f.window_start"))
                        & F.col("a.Country").eqNullSafe(F.col("f.Country"))).where(
        "abs(a.UniqueCustomers - f.UniqueCustomers) <= greatest(1, 0.1 * f.UniqueCustomers)")
    assert close.count() >= 0.95 * full.count()


def test_replay_is_a_prefix_per_partition(spark, sf001):
    replay = streams.replay_messages(spark, sf001, max_records=1000)
    assert replay.count() == 1000
    cut = replay.groupBy("partition").agg(F.max("offset").alias("m"), F.count("*").alias("n"))
    topic = spark.read.parquet(os.path.join(sf001, "line_messages.parquet"))
    below = topic.join(cut, "partition").where("offset <= m").groupBy("partition", "n").count()
    assert below.where("count != n").count() == 0


def test_stream_scores_equal_batch_scores(spark, sf0001):
    from tillroll.plans import models
    s = streams.stream_score_requests(spark, sf0001).select("request_id", "predicted_quantity")
    b = models.batch_score_requests(spark, sf0001)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_ingest_resumes_when_the_topic_grows(spark, sf001):
    import shutil
    topic = pd.read_parquet(os.path.join(sf001, "line_messages.parquet"))
    folder = tempfile.mkdtemp(prefix="topic-")
    half = len(topic) // 2
    topic.iloc[:half].to_parquet(os.path.join(folder, "line_messages-0001.parquet"))
    shutil.copy(os.path.join(sf001, "ledger_lines.parquet"), folder)
    first = streams.ingest_message_stream(spark, folder).count()
    topic.iloc[half:].to_parquet(os.path.join(folder, "line_messages-0002.parquet"))
    both = streams.ingest_message_stream(spark, folder).count()
    storable = streams.parse_line_messages(spark, sf001) \
        .where("StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0")
    assert first < both == storable.count()


def test_windowed_sales_with_rocksdb_state(spark, sf001):
    default = streams.windowed_country_sales(spark, sf001)
    rocks = streams.windowed_country_sales(spark, sf001, state_store="rocksdb")
    assert default.exceptAll(rocks).count() == 0 and rocks.exceptAll(default).count() == 0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != streams.ROCKSDB_PROVIDER


def test_late_records_do_not_depend_on_the_batches(spark, sf001):
    expected = sorted(map(tuple, streams.late_records(spark, sf001).collect()))
    assert expected and sorted(map(tuple, streams.late_records(spark, sf001).collect())) == expected
    topic = pd.read_parquet(os.path.join(sf001, "line_messages.parquet")).sort_values(["timestamp", "partition", "offset"])
    folder = tempfile.mkdtemp(prefix="topic-")
    cuts = [0, 1, 700, 701, 3000, len(topic)]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        topic.iloc[start:end].to_parquet(os.path.join(folder, f"line_messages-{i:04d}.parquet"))
        if i in (1, 2):  # stop and go on
            streams.late_records(spark, folder, files_per_batch=1)
    assert sorted(map(tuple, streams.late_records(spark, folder, files_per_batch=1).collect())) == expected
