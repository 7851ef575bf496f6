"""Batch jobs, ad-hoc SQL, scale-up, the weekday-hour pivot and the rule-based estimate."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators.adhoc import RejectedQuery, run_select
from tillroll.plans import estimates, jobs, reports
from tillroll.session import storage_path
from tillroll.sources.tables import publish_table, read_published


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_report_job_writes_its_three_tables(spark, sf001):
    country = jobs.batch_report_job(spark, sf001)
    assert _same(country, reports.country_rank(spark, sf001))
    place = jobs._reports_place(spark, sf001)
    assert _same(read_published(spark, f"{place}/daily_moving_average"), reports.daily_moving_average(spark, sf001))
    assert _same(read_published(spark, f"{place}/monthly_growth"), reports.monthly_growth(spark, sf001))


def test_refresh_marts_and_lag_job(spark, sf001):
    assert _same(jobs.refresh_marts(spark, sf001), reports.demand_features(spark, sf001))
    place = jobs._reports_place(spark, sf001)
    assert _same(read_published(spark, f"{place}/marts/country"), reports.country_mart(spark, sf001))
    assert _same(jobs.lag_feature_job(spark, sf001), reports.lag_features(spark, sf001))


def test_publish_keeps_previous_version_readable(spark):
    base = storage_path(spark, "test_publish", os.urandom(4).hex())
    publish_table(spark.range(3), base)
    publish_table(spark.range(5), base)
    assert read_published(spark, base).count() == 5
    with pytest.raises(Exception):
        publish_table(spark.range(2).select(F.assert_true(F.lit(False)).alias("x")), base)
    assert read_published(spark, base).count() == 5
    publish_table(spark.range(7), base)
    assert read_published(spark, base).count() == 7


def test_run_select_guard(spark, sf001):
    jobs.register_transactions(spark, sf001)
    assert run_select(spark, "SELECT InvoiceNo FROM ledger_lines").count() == 20
    assert run_select(spark, "SELECT InvoiceNo FROM ledger_lines LIMIT 50;").count() == 50
    cte = run_select(spark, "WITH c AS (SELECT Country, SUM(Quantity) q FROM transactions GROUP BY Country) "
                            "SELECT * FROM c ORDER BY q DESC")
    assert cte.count() <= 20
    for bad in ["DROP TABLE ledger_lines", "INSERT INTO ledger_lines SELECT * FROM ledger_lines",
                "SELECT 1; DROP TABLE ledger_lines", "CREATE TABLE x AS SELECT 1"]:
        with pytest.raises(RejectedQuery):
            run_select(spark, bad)
    assert spark.table("ledger_lines").count() > 0
    money = run_select(spark, "SELECT UnitPrice * 1.0001 AS p FROM ledger_lines")
    assert all(round(r.p, 2) == r.p for r in money.collect())


def test_replica_scale_up_size(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "ledger_lines.parquet")).count()
    assert jobs.replica_scale_up(spark, sf0001, target=3 * n + 1, seed=42).count() == 4 * n


def test_heatmap_pivot_shape_and_totals(spark, odd):
    pivot = reports.heatmap_pivot(spark, odd).toPandas()
    assert pivot.DayOfWeek.tolist() == list(range(7)) and len(pivot.columns) == 26
    assert pivot.DayName.tolist() == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    ledger = pd.read_parquet(os.path.join(odd, "ledger_lines.parquet"))
    ledger["dow"] = ledger.InvoiceDate.dt.dayofweek
    by_day = (ledger.Quantity * ledger.UnitPrice).groupby(ledger.dow).sum()
    for row in pivot.itertuples():
        total = sum(getattr(row, f"h{h:02d}") for h in range(24))
        assert total == pytest.approx(by_day.get(row.DayOfWeek, 0.0), rel=1e-9, abs=1e-9)


def _rule(df):
    price = np.maximum(df.AvgUnitPrice.astype(float), 0.5)
    s = np.where(df.Month.isin([11, 12]), 1.3, np.where(df.Month.isin([6, 7]), 0.85, 1.0))
    return np.maximum(1, np.floor(df.NumInvoices.astype(float) * (15.0 / price) * s)).astype("int64")


def test_rule_estimate_reports(spark, sf001):
    feats = reports.demand_features(spark, sf001).toPandas()
    pred = _rule(feats)
    err = feats.TotalQuantity - pred
    m = estimates.regression_metrics(spark, sf001).first()
    assert m.Rows == len(feats)
    assert m.RMSE == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-9)
    sst = ((feats.TotalQuantity - feats.TotalQuantity.mean()) ** 2).sum()
    assert m.R2 == pytest.approx(1 - (err ** 2).sum() / sst, rel=1e-9)
    d = estimates.detailed_metrics(spark, sf001).first()
    assert d.MAPE == pytest.approx((np.abs(err) / np.maximum(feats.TotalQuantity, 1)).mean() * 100, rel=1e-9)
    assert d.StdResidual == pytest.approx(err.std(ddof=1), rel=1e-9)
    hist = estimates.residual_histogram(spark, sf001).orderBy("Bin").toPandas()
    assert hist.Count.sum() == len(feats) and len(hist) == 50
    assert hist.StdPop.iloc[0] == pytest.approx(err.std(ddof=0), rel=1e-9)
    weekly = estimates.weekly_actual_vs_predicted(spark, sf001).toPandas()
    assert weekly.Actual.sum() == feats.TotalQuantity.sum() and weekly.Predicted.sum() == pred.sum()
    assert all(w == f"{y}-W{k:02d}" for w, y, k in zip(weekly.Week, weekly.Year, weekly.WeekOfYear))
    sample = estimates.prediction_sample(spark, sf001)
    assert sample.count() == 2000 and _same(sample, estimates.prediction_sample(spark, sf001))
    assert sample.dropDuplicates(["StockCode", "Country", "Year", "Month", "WeekOfYear", "DayOfWeek"]).count() == 2000


def test_calendar_helpers(spark):
    import datetime as dt
    from tillroll.functions import shift, week_label
    row = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10, 30), 2023, 7)], "ts timestamp, y int, w int") \
        .select(shift("ts", 1, 5).alias("s"), week_label("y", "w").alias("l")).first()
    assert row.s == dt.datetime(2024, 2, 29, 15, 30) and row.l == "2023-W07"


def test_empty_slice_gives_zeros_and_na(spark, sf001):
    r = reports.sliced_kpis(spark, sf001, country="Nowhere", year=2023).first()
    assert (r.TotalRevenue, r.Invoices, r.Customers, r.Products, r.Countries, r.AvgOrderValue, r.TopCountry) == (
        0.0, 0, 0, 0, 0, 0.0, "N/A")
    everything = reports.sliced_kpis(spark, sf001, country=None, year=None).first()
    assert everything == reports.kpis(spark, sf001).first()
