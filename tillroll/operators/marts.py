"""Marts that can be brought up to date without reading old transactions.

``invoice_days`` keeps one row per day, country, invoice and customer with exact sums.
The states of two sets of lines, put together, are the state of both: sums add up and
the invoices and customers of either are there to be counted once.  An invoice has a
few dozen lines, so the state is far smaller than what it stands for.

``hour_sums`` and ``product_sums`` are merged by adding up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_name, month_label
from tillroll.functions.money import line_units, money_double, round2, units_to_money
from tillroll.operators.reports import PRODUCT, top_n

STATE = "Date date, Country string, InvoiceNo string, CustomerID string, Units decimal(28,0), Quantity bigint, Lines bigint"


def invoice_days(tx: DataFrame) -> DataFrame:
    """``Date, Country, InvoiceNo, CustomerID`` with their revenue (ten-thousandths of a pound), quantity and lines."""
    return tx.groupBy(F.to_date("InvoiceDate").alias("Date"), "Country", "InvoiceNo", "CustomerID").agg(
        F.sum(line_units().cast("decimal(20,0)")).cast("decimal(28,0)").alias("Units"),
        F.sum("Quantity").alias("Quantity"), F.count(F.lit(1)).alias("Lines"))


def _sums(tx: DataFrame, *keys) -> DataFrame:
    return tx.groupBy(*keys).agg(F.sum(line_units().cast("decimal(20,0)")).cast("decimal(28,0)").alias("Units"),
                                 F.sum("Quantity").alias("Quantity"), F.count(F.lit(1)).alias("Lines"))


def hour_sums(tx: DataFrame) -> DataFrame:
    return _sums(tx, day_name("InvoiceDate").alias("DayName"), F.hour("InvoiceDate").alias("Hour"))


def product_sums(tx: DataFrame) -> DataFrame:
    return _sums(tx, *PRODUCT)


def _revenue():
    return units_to_money(F.sum("Units"))


def daily_mart(state: DataFrame) -> DataFrame:
    return state.groupBy("Date").agg(money_double(_revenue()).alias("DailyRevenue"), F.count_distinct("InvoiceNo").alias("DailyTx"),
                                     F.count_distinct("CustomerID").alias("DailyCust")).orderBy("Date")


def daily_line_count(state: DataFrame) -> DataFrame:
    return state.groupBy("Date").agg(F.sum("Lines").alias("Lines")).orderBy("Date")


def monthly_trend(state: DataFrame) -> DataFrame:
    return state.groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month")).agg(
        round2(_revenue()).alias("MonthlyRevenue"), F.sum("Quantity").alias("TotalQuantity"),
        F.count_distinct("InvoiceNo").alias("Invoices")).orderBy("Year", "Month")


def monthly_mart(state: DataFrame) -> DataFrame:
    return state.groupBy(month_label("Date").alias("YearMonth")).agg(
        money_double(_revenue()).alias("Revenue"), F.sum("Quantity").alias("Qty")).orderBy("YearMonth")


def country_mart(state: DataFrame, n: int = 15) -> DataFrame:
    agg = state.groupBy("Country").agg(
        _revenue().alias("TotalRevenue"), F.sum(F.when(F.col("InvoiceNo").isNotNull(), F.col("Lines")).otherwise(0)).alias("Transactions"),
        F.count_distinct("CustomerID").alias("Customers"))
    return top_n(agg, n, F.desc("TotalRevenue"), F.asc_nulls_last("Country")).withColumn("TotalRevenue", money_double("TotalRevenue"))


def sales_heatmap(state: DataFrame) -> DataFrame:
    return state.groupBy("DayName", "Hour").agg(money_double(_revenue()).alias("Revenue"), F.sum("Quantity").alias("Quantity"),
                                                F.sum("Lines").alias("Lines"))


def top_products(state: DataFrame, n: int = 20) -> DataFrame:
    agg = state.groupBy(*PRODUCT).agg(F.sum("Quantity").alias("TotalQty"), _revenue().alias("TotalRevenue"))
    return top_n(agg, n, F.desc("TotalRevenue"), *[F.asc_nulls_last(c) for c in PRODUCT]).withColumn(
        "TotalRevenue", money_double("TotalRevenue"))
