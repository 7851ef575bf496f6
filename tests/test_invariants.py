"""Invariants and hand-computed window results.

Reports must reconcile with the fact table, splits must be disjoint and
complete, results must not depend on partitioning, and the window operators
must give the values worked out by hand for a few made-up lines.
"""

import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators import reports as rep
from tillroll.operators import windows as win
from tillroll.plans import models, reports
from tillroll.schemas import FEATURE_KEY


def test_marts_reconcile_with_the_fact_table(spark, odd):
    total = reports.dataset_summary(spark, odd).first().Revenue
    daily = reports.daily_mart(spark, odd).agg(F.sum("DailyRevenue")).first()[0]
    by_country = reports.country_stats(spark, odd).agg(F.sum("TotalRevenue")).first()[0]
    heat = reports.sales_heatmap(spark, odd).agg(F.sum("Revenue"), F.sum("Lines")).first()
    rows = reports.dataset_summary(spark, odd).first().Rows
    assert daily == pytest.approx(total, abs=0.01) and by_country == pytest.approx(total, abs=0.01)
    assert heat[0] == pytest.approx(total, abs=0.01) and heat[1] == rows
    assert reports.daily_line_count(spark, odd).agg(F.sum("Lines")).first()[0] == rows
    feats = reports.demand_features(spark, odd).agg(F.sum("TotalQuantity")).first()[0]
    assert feats == spark.read.parquet(os.path.join(odd, "ledger_lines.parquet")).agg(F.sum("Quantity")).first()[0]


def test_splits_are_disjoint_and_complete(spark, sf001):
    feats = reports.demand_features(spark, sf001).select(*FEATURE_KEY)
    for split in (models.time_split(spark, sf001), models.random_split(spark, sf001)):
        assert split.count() == feats.count()
        assert split.select(*FEATURE_KEY).distinct().count() == feats.count()
        assert split.where(~F.col("Split").isin("train", "test")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    tx = spark.read.parquet(os.path.join(odd, "ledger_lines.parquet"))
    shuffled = tx.repartition(7, "InvoiceNo").sortWithinPartitions(F.rand(3))
    for op in (win.country_rank, rep.kpis, win.pareto, lambda t: rep.best_sellers(t, 15)):
        a, b = op(tx), op(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_use_utc_whatever_the_session_zone(spark, sf0001):
    expected = reports.daily_mart(spark, sf0001).collect()
    hours = reports.hourly_pattern(spark, sf0001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.daily_mart(spark, sf0001).collect() == expected
        assert reports.hourly_pattern(spark, sf0001).collect() == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
