"""Demand features: per product, country and day, and their lag features.

A product-country-day is the grain of both the model's feature rows and the
daily product series.  The calendar key (Year, Month, ISO week, weekday) of a
feature row is a function of its date, so both tables aggregate on
(StockCode, Country, Date) and derive the calendar parts afterwards: a
smaller shuffle key, and one pass serves both shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of_week, iso_week
from tillroll.functions.money import line_units, money_double, price_units, round2, units_to_money
from tillroll.operators.reports import top_n


def product_invoices(tx: DataFrame) -> DataFrame:
    """``StockCode, Country, Date, InvoiceNo, CustomerID`` with exact sums and the first description with its time.

    The rows of two sets of lines, put together, stand for both sets.
    """
    described = F.when(F.col("Description").isNotNull(), F.struct("InvoiceDate", "Description"))
    return tx.groupBy("StockCode", "Country", F.to_date("InvoiceDate").alias("Date"), "InvoiceNo", "CustomerID").agg(
        F.sum("Quantity").alias("Quantity"), F.sum(line_units().cast("decimal(20,0)")).cast("decimal(28,0)").alias("Units"),
        F.sum(price_units().cast("decimal(20,0)")).cast("decimal(28,0)").alias("PriceUnits"),
        F.count(price_units()).alias("Prices"), F.min(described).alias("First"))


def product_days(invoices: DataFrame) -> DataFrame:
    """One row per StockCode, Country and Date, from :func:`product_invoices`.

    The description travels with the sums, so the transactions are read once.
    """
    mean_price = F.sum("PriceUnits").cast("double") / (F.sum("Prices").cast("double") * F.lit(1e4))
    return invoices.groupBy("StockCode", "Country", "Date").agg(
        F.sum("Quantity").alias("_qty"), units_to_money(F.sum("Units")).alias("_rev"), mean_price.alias("_price"),
        F.count_distinct("InvoiceNo").alias("NumInvoices"), F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.min("First").alias("_first")).withColumn("Description", F.col("_first.Description")).drop("_first")


def calendar_of(date: str = "Date") -> dict:
    d = F.col(date)
    return {"Year": F.year(d), "Month": F.month(d), "WeekOfYear": iso_week(d), "DayOfWeek": day_of_week(d)}


def demand_features(tx: DataFrame) -> DataFrame:
    """Feature rows keyed by StockCode, Country, Year, Month, WeekOfYear, DayOfWeek;
    rows with non-positive total quantity are dropped."""
    return feature_rows(product_days(product_invoices(tx)))


def feature_rows(days: DataFrame) -> DataFrame:
    """Feature rows from one row per product, country and day."""
    return days.where(F.col("_qty") > 0).select(
        "StockCode", "Country", *[v.alias(k) for k, v in calendar_of().items()],
        F.col("_qty").alias("TotalQuantity"), money_double("_rev").alias("TotalRevenue"),
        money_double("_price").alias("AvgUnitPrice"), "NumInvoices", "UniqueCustomers", "Description")


def product_daily(tx: DataFrame) -> DataFrame:
    """Daily series per product and country: quantity, revenue, price, invoices, customers."""
    cal = calendar_of()
    return product_days(product_invoices(tx)).where(F.col("_qty") > 0).select(
        "StockCode", "Country", "Date", *[v.alias(k) for k, v in cal.items()],
        F.col("_qty").alias("DailyQty"), money_double("_rev").alias("DailyRevenue"),
        money_double("_price").alias("AvgPrice"), "NumInvoices", "UniqueCustomers", "Description")


def lag_features(daily: DataFrame, n: int = 7) -> DataFrame:
    """Previous row, change and n-row mean of quantity per product-country series.

    The window partitions by series, so each task sorts only its own series'
    days; a hot product is split across countries and its series are bounded
    by the number of trading days.
    """
    series = Window.partitionBy("StockCode", "Country").orderBy("Date")
    prev_qty = F.lag("DailyQty").over(series)
    return daily.select(
        "StockCode", "Country", "Date", "DailyQty", "DailyRevenue",
        F.coalesce(prev_qty, F.lit(0).cast("bigint")).alias("PrevDayQty"),
        F.coalesce(F.lag("DailyRevenue").over(series), F.lit(0.0)).alias("PrevDayRev"),
        F.coalesce(F.col("DailyQty") - prev_qty, F.lit(0).cast("bigint")).alias("QtyChange"),
        F.avg("DailyQty").over(series.rowsBetween(-(n - 1), Window.currentRow)).alias("Avg7DayQty"),
    )


def feature_stats_by_country(lags: DataFrame, n: int = 10) -> DataFrame:
    """Per country: number of lag-feature rows and rounded means; top n by rows."""
    agg = lags.groupBy("Country").agg(
        F.count(F.lit(1)).alias("FeatureRows"), F.avg("DailyQty").alias("_q"),
        F.avg("DailyRevenue").alias("_r"), F.avg("Avg7DayQty").alias("_a"))
    return top_n(agg, n, F.desc("FeatureRows"), F.asc_nulls_last("Country")).select(
        "Country", "FeatureRows", round2("_q").alias("AvgDailyQty"), round2("_r").alias("AvgDailyRevenue"),
        round2("_a").alias("Avg7DayQty"))
