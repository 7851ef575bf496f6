"""Baskets split into blocks, forecasts that never look ahead, drift, and CSV text."""

import math

import pytest
from pyspark.sql import functions as F

from tillroll.operators import drift, forecast, products, reports, stock


def test_baskets_larger_than_a_block_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(products, "BASKET_BLOCK", 3)
    lines = [("1", f"p{i:02}") for i in range(20)] + [("2", "p01"), ("2", "p02"), ("2", "p02"), ("3", "p01")]
    got = {(r.ProductA, r.ProductB): r for r in products.basket_pairs(
        spark.createDataFrame(lines, "InvoiceNo string, StockCode string")).collect()}
    assert len(got) == 190 and sum(r.Together for r in got.values()) == 191
    pair = got["p01", "p02"]
    assert (pair.Together, pair.InvoicesA, pair.InvoicesB) == (2, 3, 2)
    assert pair.Support == pytest.approx(2 / 3) and pair.Lift == pytest.approx(1.0)


def test_forecast_uses_earlier_weeks_only(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/ledger_lines.parquet")
    weeks = forecast.forecast_backtest(tx).collect()
    first = min(r.Week for r in weeks)
    assert first.weekday() == 0 and all(r.Prediction >= 0 for r in weeks)
    assert len({(r.StockCode, r.Country, r.Week) for r in weeks}) == len(weeks)
    late = F.col("InvoiceDate") >= F.lit(str(first)).cast("timestamp")
    changed = forecast.forecast_backtest(tx.withColumn("Quantity", F.when(late, F.col("Quantity") * 50 + 7)
                                                       .otherwise(F.col("Quantity")))).collect()
    start = {(r.StockCode, r.Country): r.Prediction for r in weeks if r.Week == first}
    assert start == {(r.StockCode, r.Country): r.Prediction for r in changed if r.Week == first}


def test_drift_matches_a_plain_count(spark):
    # Made-up feature values with ties and a null.
    old = [float(i % 7) for i in range(50)] + [2.0] * 20
    new = [float(i % 11) for i in range(30)] + [None] * 3
    got = drift.feature_drift(*[spark.createDataFrame([(v,) for v in side], "a double") for side in (old, new)], ["a"]).first()
    cuts = sorted({min(v for v in old if sum(x <= v for x in old) * 10 >= k * len(old)) for k in range(1, 10)})

    def shares(side):
        places = [None if v is None else sum(c < v for c in cuts) for v in side]
        return [max(places.count(r) / len(side), 0.0001) for r in [None, *range(len(cuts) + 1)]]

    expected = sum((q - p) * math.log(q / p) for p, q in zip(shares(old), shares(new)))
    assert got.PSI == pytest.approx(expected) and got.NullShare == pytest.approx(3 / 33)


def test_restated_lines_split_no_product(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/ledger_lines.parquet")
    master = stock.product_master(tx)
    restated = stock.restated_lines(tx, master)
    assert restated.schema == tx.schema and restated.count() == tx.count()
    again = stock.product_master(restated)
    assert again.where("Spellings != 1").isEmpty() and again.drop("Spellings").exceptAll(master.drop("Spellings")).isEmpty()


def test_heatmap_metrics(spark, sf0001):
    tx = spark.read.parquet(f"{sf0001}/ledger_lines.parquet")
    whole = {m: sum(sum(row[2:]) for row in reports.heatmap_pivot(tx, m).collect()) for m in reports.HEATMAP_METRICS}
    assert whole["lines"] == tx.count() and whole["quantity"] == tx.agg(F.sum("Quantity")).first()[0]
