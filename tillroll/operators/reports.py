"""Grouped sales reports and top-n marts over transactions.

Every report reads the transaction columns it needs (so the scan prunes the
rest), aggregates with Spark's partial/final aggregation (a hot country,
product or customer is pre-combined inside each task before the shuffle), and
sorts only the aggregated rows.  Money is summed exactly (see
``tillroll.functions.money``) and rounded half away from zero.  Null group
keys are groups of their own, so report totals reconcile with the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.calendar import day_name, day_of_week, month_label
from tillroll.functions.money import (
    mean_money,
    money_double,
    money_sum,
    price_units,
    round2,
    units_to_money,
)
from tillroll.functions.seasons import season


def lines() -> Column:
    return F.count(F.lit(1))


def exact_mean(c: str | Column) -> Column:
    """Mean of an integer column as a high-scale decimal (no float error before rounding)."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast(DecimalType(20, 0))).cast(DecimalType(24, 0))
    return F.try_divide(total, F.count(col).cast(DecimalType(20, 0)))


def price_mean_exact(price: str = "UnitPrice") -> Column:
    """Exact unweighted mean of the unit price over lines, as a decimal (for rounding)."""
    units = price_units(price)
    return mean_money(units_to_money(F.sum(units.cast(DecimalType(20, 0)))), F.count(units))


def price_mean(price: str = "UnitPrice") -> Column:
    """Unweighted mean unit price as the double nearest the exact mean: one
    division of two integers that doubles hold exactly."""
    units = price_units(price)
    return F.sum(units.cast(DecimalType(20, 0))).cast("double") / (F.count(units).cast("double") * F.lit(1e4))


def top_n(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows in the given order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def first_rows(df: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
    """First n rows of any table in a stated order, for previews and bounded replays."""
    return top_n(df, n, *[F.col(c) if isinstance(c, str) else c for c in order])


# ---------------------------------------------------------------- by country

def country_revenue(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top n countries by revenue: lines, revenue, mean line revenue, customers."""
    agg = tx.groupBy("Country").agg(
        lines().alias("TotalTransactions"), money_sum().alias("_rev"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"))
    return top_n(agg, n, F.desc("_rev"), F.asc_nulls_last("Country")).select(
        "Country", "TotalTransactions", round2("_rev").alias("TotalRevenue"),
        round2(mean_money("_rev", "TotalTransactions")).alias("AvgRevenue"), "UniqueCustomers")


def country_stats(tx: DataFrame) -> DataFrame:
    """Every country: revenue, lines, customers and unweighted mean unit price."""
    agg = tx.groupBy("Country").agg(
        money_sum().alias("_rev"), lines().alias("Transactions"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"), price_mean().alias("_price"))
    return agg.orderBy(F.desc("_rev"), F.asc_nulls_last("Country")).select(
        "Country", money_double("_rev").alias("TotalRevenue"), "Transactions", "UniqueCustomers",
        money_double("_price").alias("AvgPrice"))


def country_mart(tx: DataFrame, n: int = 15) -> DataFrame:
    """Dashboard country mart: top n by revenue with invoice lines and customers."""
    agg = tx.groupBy("Country").agg(
        money_sum().alias("_rev"), F.count("InvoiceNo").alias("Transactions"),
        F.count_distinct("CustomerID").alias("Customers"))
    return top_n(agg, n, F.desc("_rev"), F.asc_nulls_last("Country")).select(
        "Country", money_double("_rev").alias("TotalRevenue"), "Transactions", "Customers")


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    agg = tx.groupBy("Country").agg(money_sum().alias("_rev"))
    return top_n(agg, n, F.desc("_rev"), F.asc_nulls_last("Country")).select(
        "Country", money_double("_rev").alias("Revenue"))


def country_list(tx: DataFrame) -> DataFrame:
    """Distinct non-null countries in code-point order, for filters."""
    return tx.select("Country").where(F.col("Country").isNotNull()).distinct().orderBy("Country")


def dimension_values(tx: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of any column (countries, years, ...)."""
    return tx.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


# ---------------------------------------------------------------- by time

def daily_mart(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(
        money_sum().alias("_rev"), F.count_distinct("InvoiceNo").alias("DailyTx"),
        F.count_distinct("CustomerID").alias("DailyCust"))
    return agg.select("Date", money_double("_rev").alias("DailyRevenue"), "DailyTx", "DailyCust").orderBy("Date")


def daily_line_count(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(lines().alias("Lines")).orderBy("Date")


def monthly_trend(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month")).agg(
        money_sum().alias("_rev"), F.sum("Quantity").alias("TotalQuantity"),
        F.count_distinct("InvoiceNo").alias("Invoices"))
    return agg.select("Year", "Month", round2("_rev").alias("MonthlyRevenue"), "TotalQuantity",
                      "Invoices").orderBy("Year", "Month")


def monthly_mart(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(month_label("InvoiceDate").alias("YearMonth")).agg(
        money_sum().alias("_rev"), F.sum("Quantity").alias("Qty"))
    return agg.select("YearMonth", money_double("_rev").alias("Revenue"), "Qty").orderBy("YearMonth")


def hourly_pattern(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.hour("InvoiceDate").alias("Hour")).agg(
        lines().alias("Transactions"), money_sum().alias("_rev"), exact_mean("Quantity").alias("_q"))
    return agg.select("Hour", "Transactions", round2("_rev").alias("Revenue"),
                      round2("_q").alias("AvgQuantity")).orderBy("Hour")


def weekday_revenue(tx: DataFrame) -> DataFrame:
    """By English day name (output column DayOfWeek), busiest first."""
    agg = tx.groupBy(day_name("InvoiceDate").alias("DayOfWeek")).agg(
        lines().alias("Transactions"), money_sum().alias("_rev"), F.sum("Quantity").alias("TotalQuantity"))
    return agg.orderBy(F.desc("_rev"), "DayOfWeek").select(
        "DayOfWeek", "Transactions", round2("_rev").alias("TotalRevenue"),
        round2(mean_money("_rev", "Transactions")).alias("AvgRevenue"), "TotalQuantity")


def seasonal_demand(tx: DataFrame) -> DataFrame:
    """By calendar season of the month: Winter 12-2, Spring 3-5, Summer 6-8, Autumn 9-11."""
    agg = tx.groupBy(season(F.month("InvoiceDate")).alias("Season")).agg(
        lines().alias("Transactions"), money_sum().alias("_rev"), F.sum("Quantity").alias("TotalQuantity"),
        price_mean_exact().alias("_price"), F.count_distinct("StockCode").alias("UniqueProducts"))
    return agg.orderBy(F.desc("_rev"), "Season").select(
        "Season", "Transactions", round2("_rev").alias("TotalRevenue"), "TotalQuantity",
        round2("_price").alias("AvgPrice"), "UniqueProducts")


def order_value_by_month(tx: DataFrame) -> DataFrame:
    """Revenue per distinct invoice, per yyyy-MM month."""
    agg = tx.groupBy(month_label("InvoiceDate").alias("MonthStr")).agg(
        money_sum().alias("_rev"), F.count_distinct("InvoiceNo").alias("Invoices"))
    return agg.select("MonthStr", round2("_rev").alias("Revenue"), "Invoices",
                      round2(mean_money("_rev", "Invoices")).alias("AvgOrderValue")).orderBy("MonthStr")


def busiest_hour(tx: DataFrame) -> DataFrame:
    """The hour of day with the most revenue (earliest hour on ties)."""
    agg = tx.groupBy(F.hour("InvoiceDate").alias("Hour")).agg(
        money_sum().alias("_rev"), lines().alias("Transactions"))
    return top_n(agg, 1, F.desc("_rev"), F.asc("Hour")).select(
        "Hour", round2("_rev").alias("Revenue"), "Transactions")


def revenue_by_year(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy(F.year("InvoiceDate").alias("Year")).agg(money_sum().alias("_rev"))
    return agg.select("Year", round2("_rev").alias("Revenue")).orderBy("Year")


# ---------------------------------------------------------------- weekday x hour

def sales_heatmap(tx: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per weekday name and hour that has sales."""
    agg = tx.groupBy(day_name("InvoiceDate").alias("DayName"), F.hour("InvoiceDate").alias("Hour")).agg(
        money_sum().alias("_rev"), F.sum("Quantity").alias("Quantity"), lines().alias("Lines"))
    return agg.select("DayName", "Hour", money_double("_rev").alias("Revenue"), "Quantity", "Lines")


HOURS = list(range(24))


HEATMAP_METRICS = {"revenue": lambda: money_sum(), "quantity": lambda: F.sum("Quantity"), "lines": lines}


def heatmap_pivot(tx: DataFrame, metric: str = "revenue") -> DataFrame:
    """Always 7 weekday rows (Monday = 0) by 24 hour columns h00..h23 of a metric, 0 when empty.

    ``metric`` is ``revenue``, ``quantity`` or ``lines``.

    The pivot lists its 24 values, so Spark needs no pass to discover them and
    aggregates (weekday, hour) partially before the shuffle.  A 7-row weekday
    dimension guarantees every row.
    """
    spark = tx.sparkSession
    cells = (tx.withColumn("Hour_", F.hour("InvoiceDate"))
             .groupBy(day_of_week("InvoiceDate").alias("DayOfWeek"))
             .pivot("Hour_", HOURS)
             .agg(HEATMAP_METRICS[metric]()))
    # A Monday plus n days names weekday n.
    days = spark.range(7).select(F.col("id").cast("int").alias("DayOfWeek")).withColumn(
        "DayName", day_name(F.date_add(F.lit("2024-01-01").cast("date"), F.col("DayOfWeek"))))
    grid = days.join(F.broadcast(cells), "DayOfWeek", "left")
    hour_cols = [F.coalesce(money_double(F.col(str(h))), F.lit(0.0)).alias(f"h{h:02d}") for h in HOURS]
    return grid.select("DayOfWeek", "DayName", *hour_cols).orderBy("DayOfWeek")


# ---------------------------------------------------------------- headline figures

def kpis(tx: DataFrame) -> DataFrame:
    """One row: revenue, distinct invoices, customers, products and countries,
    revenue per invoice and the top-revenue country (N/A when there is none)."""
    totals = tx.agg(
        money_sum().alias("_rev"), F.count_distinct("InvoiceNo").alias("Invoices"),
        F.count_distinct("CustomerID").alias("Customers"), F.count_distinct("StockCode").alias("Products"),
        F.count_distinct("Country").alias("Countries"))
    by_country = tx.where(F.col("Country").isNotNull()).groupBy("Country").agg(money_sum().alias("_crev"))
    top = top_n(by_country, 1, F.desc("_crev"), F.asc("Country")).select("Country")
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,4)"))
    return totals.select(
        round2(rev).alias("TotalRevenue"), "Invoices", "Customers", "Products", "Countries",
        round2(mean_money(rev, F.greatest(F.col("Invoices"), F.lit(1)))).alias("AvgOrderValue"),
        F.coalesce(top.scalar(), F.lit("N/A")).alias("TopCountry"))


def dataset_summary(tx: DataFrame) -> DataFrame:
    """One-row overview: date range, rows, revenue and distinct counts."""
    agg = tx.agg(
        F.min("InvoiceDate").alias("FirstDate"), F.max("InvoiceDate").alias("LastDate"),
        lines().alias("Rows"), money_sum().alias("_rev"),
        F.count_distinct("InvoiceNo").alias("Invoices"), F.count_distinct("StockCode").alias("Products"),
        F.count_distinct("CustomerID").alias("Customers"), F.count_distinct("Country").alias("Countries"))
    return agg.select("FirstDate", "LastDate", "Rows", round2("_rev").alias("Revenue"), "Invoices",
                      "Products", "Customers", "Countries",
                      round2(mean_money("_rev", "Invoices")).alias("RevenuePerInvoice"))


# ---------------------------------------------------------------- products and customers

PRODUCT = ["StockCode", "Description"]


def _product_order() -> list[Column]:
    return [F.asc_nulls_last("StockCode"), F.asc_nulls_last("Description")]


def best_sellers(tx: DataFrame, n: int = 15) -> DataFrame:
    """Top n products (StockCode, Description pairs) by quantity, with revenue and buyers."""
    agg = tx.groupBy(*PRODUCT).agg(
        F.sum("Quantity").alias("TotalQtySold"), money_sum().alias("_rev"),
        F.count_distinct("CustomerID").alias("BuyerCount"))
    return top_n(agg, n, F.desc("TotalQtySold"), *_product_order()).select(
        "StockCode", "Description", "TotalQtySold", round2("_rev").alias("TotalRevenue"), "BuyerCount")


def top_products(tx: DataFrame, n: int = 20) -> DataFrame:
    """Product mart: top n products by revenue, with quantity."""
    agg = tx.groupBy(*PRODUCT).agg(F.sum("Quantity").alias("TotalQty"), money_sum().alias("_rev"))
    return top_n(agg, n, F.desc("_rev"), *_product_order()).select(
        "StockCode", "Description", "TotalQty", money_double("_rev").alias("TotalRevenue"))


def customer_rfm(tx: DataFrame, n: int = 15) -> DataFrame:
    """Recency, frequency and monetary figures for the n highest-spending known customers."""
    agg = tx.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("Frequency"), money_sum().alias("_rev"),
        F.max("InvoiceDate").alias("LastPurchase"), F.min("InvoiceDate").alias("FirstPurchase"),
        lines().alias("_lines"))
    return top_n(agg, n, F.desc("_rev"), F.asc("CustomerID")).select(
        "CustomerID", "Frequency", round2("_rev").alias("MonetaryValue"), "LastPurchase", "FirstPurchase",
        round2(mean_money("_rev", "_lines")).alias("AvgOrderValue"))


def products_sold_in_month(tx: DataFrame, month: int = 12) -> DataFrame:
    """Every product sold in a calendar month (any year) with its quantity."""
    return (tx.where(F.month("InvoiceDate") == F.lit(month))
            .groupBy(*PRODUCT).agg(F.sum("Quantity").alias("Quantity"))
            .orderBy(F.desc("Quantity"), *_product_order()))
