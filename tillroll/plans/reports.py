"""Sales reports over the stored transactions of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features as feat
from tillroll.operators import reports as rep
from tillroll.operators import windows as win
from tillroll.operators import prepare
from tillroll.operators.prepare import slice_transactions
from tillroll.plans.common import ledger


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rep.country_revenue(ledger(spark, folder), n=10)


def country_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rep.country_stats(ledger(spark, folder))


def country_mart(spark: SparkSession, folder: str) -> DataFrame:
    return rep.country_mart(ledger(spark, folder), n=15)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_countries(ledger(spark, folder), n=10)


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    return rep.country_list(ledger(spark, folder))


def daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_mart(ledger(spark, folder))


def daily_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_line_count(ledger(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rep.monthly_trend(ledger(spark, folder))


def monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    return rep.monthly_mart(ledger(spark, folder))


def hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return rep.hourly_pattern(ledger(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rep.weekday_revenue(ledger(spark, folder))


def seasonal_demand(spark: SparkSession, folder: str) -> DataFrame:
    return rep.seasonal_demand(ledger(spark, folder))


def order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rep.order_value_by_month(ledger(spark, folder))


def busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    return rep.busiest_hour(ledger(spark, folder))


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return rep.revenue_by_year(ledger(spark, folder))


def sales_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return rep.sales_heatmap(ledger(spark, folder))


def heatmap_pivot(spark: SparkSession, folder: str, metric: str = "revenue") -> DataFrame:
    return rep.heatmap_pivot(ledger(spark, folder), metric)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return rep.kpis(ledger(spark, folder))


def sliced_kpis(spark: SparkSession, folder: str, country: str | None = "United Kingdom",
                year: int | None = 2023) -> DataFrame:
    return rep.kpis(slice_transactions(ledger(spark, folder), country, year))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.dataset_summary(ledger(spark, folder))


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return rep.best_sellers(ledger(spark, folder), n=15)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_products(ledger(spark, folder), n=20)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rep.customer_rfm(ledger(spark, folder), n=15)


def products_sold_in_month(spark: SparkSession, folder: str, month: int = 12) -> DataFrame:
    return rep.products_sold_in_month(ledger(spark, folder), month)


def country_rank(spark: SparkSession, folder: str) -> DataFrame:
    return win.country_rank(ledger(spark, folder))


def daily_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return win.daily_moving_average(ledger(spark, folder))


def daily_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return win.daily_cumulative(ledger(spark, folder))


def recent_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return win.recent_daily_trend(win.daily_cumulative(ledger(spark, folder)), n=15)


def daily_trend(spark: SparkSession, folder: str, country: str | None = "France",
                year: int | None = 2024) -> DataFrame:
    return win.daily_trend(ledger(spark, folder), country, year)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return win.monthly_growth(ledger(spark, folder))


def monthly_growth_from_mart(spark: SparkSession, folder: str) -> DataFrame:
    return win.monthly_growth_from_mart(rep.monthly_trend(ledger(spark, folder)))


def country_top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return win.country_top_products_by_revenue(ledger(spark, folder), k=5)


def country_top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return win.country_top_products_by_quantity(ledger(spark, folder), k=3, n=30)


def pareto(spark: SparkSession, folder: str) -> DataFrame:
    return win.pareto(ledger(spark, folder), n=20)


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.demand_features(ledger(spark, folder))


def product_daily(spark: SparkSession, folder: str) -> DataFrame:
    return feat.product_daily(ledger(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.lag_features(feat.product_daily(ledger(spark, folder)))


def feature_stats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_stats_by_country(feat.lag_features(feat.product_daily(ledger(spark, folder))), n=10)


def with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line with its calendar parts."""
    return prepare.with_calendar(ledger(spark, folder).select("InvoiceNo", "StockCode", "InvoiceDate"))
