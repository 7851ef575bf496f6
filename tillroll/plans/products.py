"""Baskets, profit and weekly demand forecasts of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, products, stock
from tillroll.operators.estimates import regression_metrics
from tillroll.plans.common import ledger, table
from tillroll.plans.models import table_key
from tillroll.session import storage_path
from tillroll.sources.tables import publish_table, read_published


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.basket_pairs(ledger(spark, folder))


def profit_report(spark: SparkSession, folder: str) -> DataFrame:
    return products.profit_report(ledger(spark, folder), table(spark, folder, "stock_receipts"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the forecasts of the later weeks and their errors beside the naive ones; returns the forecasts."""
    place = storage_path(spark, "forecast", table_key(spark, folder))
    publish_table(forecast.forecast_backtest(ledger(spark, folder)), f"{place}/weeks")
    weeks = read_published(spark, f"{place}/weeks")
    errors = [regression_metrics(weeks, "Actual", name).select(F.lit(name).alias("Forecast"), "RMSE", "MAE")
              for name in ("Prediction", "Naive")]
    publish_table(errors[0].unionByName(errors[1]), f"{place}/errors")
    return weeks


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table of products, and the lines restated with its codes and names; returns the products."""
    place = storage_path(spark, "products", table_key(spark, folder))
    publish_table(stock.product_master(ledger(spark, folder)), f"{place}/master")
    master = read_published(spark, f"{place}/master")
    publish_table(stock.restated_lines(ledger(spark, folder), master), f"{place}/lines")
    return master


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_ageing(ledger(spark, folder), table(spark, folder, "stock_receipts"))
