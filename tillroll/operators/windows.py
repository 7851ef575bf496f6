"""Rankings, moving averages, running totals, growth and top-k per group.

Windows run only on aggregated rows: days, months, countries or products,
never on raw lines.  Unpartitioned windows (a calendar or the country list)
see one row per day or country, so their single sorted partition stays small
however large the fact table grows.  Per-group top-k windows filter directly
on the rank, which Spark turns into a per-partition group limit before the
shuffle.  Frames count rows, not calendar days: gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.calendar import month_label
from tillroll.functions.money import (
    growth_pct,
    mean_money,
    money_double,
    money_sum,
    round2,
    share_pct,
)
from tillroll.operators.prepare import slice_transactions
from tillroll.operators.reports import PRODUCT, top_n


def _daily(tx: DataFrame, with_invoices: bool = True) -> DataFrame:
    aggs = [money_sum().alias("_rev")]
    if with_invoices:
        aggs.append(F.count_distinct("InvoiceNo").alias("_inv"))
    return tx.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(*aggs)


def _trailing(order: str, n: int):
    return Window.orderBy(order).rowsBetween(-(n - 1), Window.currentRow)


def country_rank(tx: DataFrame) -> DataFrame:
    """Countries ranked by rounded revenue (ties share a rank; the next is skipped)."""
    agg = tx.groupBy("Country").agg(
        money_sum().alias("_rev"), F.count_distinct("InvoiceNo").alias("TotalInvoices"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"), F.count(F.lit(1)).alias("_lines"),
        F.sum("Quantity").alias("TotalQuantity"))
    shaped = agg.select(
        "Country", F.round("_rev", 2).alias("_rounded"), "TotalInvoices", "UniqueCustomers",
        round2(mean_money("_rev", "_lines")).alias("AvgOrderValue"), "TotalQuantity")
    ranked = shaped.withColumn("RevenueRank", F.rank().over(Window.orderBy(F.desc("_rounded"))))
    return ranked.select("Country", F.col("_rounded").cast("double").alias("TotalRevenue"), "TotalInvoices",
                         "UniqueCustomers", "AvgOrderValue", "TotalQuantity",
                         "RevenueRank").orderBy("RevenueRank", F.asc_nulls_last("Country"))


def daily_moving_average(tx: DataFrame, n: int = 7) -> DataFrame:
    """Daily revenue and invoices with n-row moving averages of the rounded values."""
    daily = _daily(tx).select("Date", F.round("_rev", 2).alias("_r2"), F.col("_inv").alias("DailyInvoices"))
    w = _trailing("Date", n)
    return daily.select(
        "Date", F.col("_r2").cast("double").alias("DailyRevenue"), "DailyInvoices",
        round2(F.avg("_r2").over(w)).alias("MA7_Revenue"),
        round2(F.avg(F.col("DailyInvoices").cast(DecimalType(20, 0))).over(w)).alias("MA7_Invoices"),
    ).orderBy("Date")


def daily_cumulative(tx: DataFrame, n: int = 7) -> DataFrame:
    """Unrounded daily revenue, its n-row moving average and running total."""
    daily = _daily(tx, with_invoices=False)
    return daily.select(
        "Date", money_double("_rev").alias("DailyRevenue"),
        money_double(F.avg("_rev").over(_trailing("Date", n))).alias("MA_7day"),
        money_double(F.sum("_rev").over(Window.orderBy("Date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow))).alias("CumulativeRevenue"),
    ).orderBy("Date")


def recent_daily_trend(daily_cumulative_rows: DataFrame, n: int = 15) -> DataFrame:
    """The latest n days of a daily_cumulative table, newest first, rounded."""
    latest = top_n(daily_cumulative_rows, n, F.desc("Date"))
    return latest.select("Date", round2("DailyRevenue").alias("Revenue"),
                         round2("MA_7day").alias("MovingAvg7Day"),
                         round2("CumulativeRevenue").alias("CumulativeTotal"))


def daily_trend(tx: DataFrame, country: str | None = "France", year: int | None = 2024, n: int = 7) -> DataFrame:
    """Daily revenue, invoices and n-row moving average inside one slice."""
    daily = _daily(slice_transactions(tx, country, year))
    return daily.select(
        "Date", money_double("_rev").alias("Revenue"), F.col("_inv").alias("Invoices"),
        money_double(F.avg("_rev").over(_trailing("Date", n))).alias("MA7"),
    ).orderBy("Date")


def monthly_growth(tx: DataFrame) -> DataFrame:
    """Per yyyy-MM month: rounded revenue, invoices, customers, the previous month's
    rounded revenue and growth in percent from the exact sums."""
    agg = tx.groupBy(month_label("InvoiceDate").alias("MonthStr")).agg(
        money_sum().alias("_rev"), F.count_distinct("InvoiceNo").alias("TotalInvoices"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"))
    prev = F.lag("_rev").over(Window.orderBy("MonthStr"))
    return agg.select(
        "MonthStr", round2("_rev").alias("TotalRevenue"), "TotalInvoices", "UniqueCustomers",
        round2(prev).alias("PrevMonthRevenue"), round2(growth_pct(F.col("_rev"), prev)).alias("GrowthPct"),
    ).orderBy("MonthStr")


def monthly_growth_from_mart(monthly: DataFrame) -> DataFrame:
    """Growth over a monthly_trend table (already rounded to cents)."""
    rev = F.col("MonthlyRevenue").cast(DecimalType(22, 2))
    prev = F.lag(rev).over(Window.orderBy("Year", "Month"))
    return monthly.select(
        "Year", "Month", F.col("MonthlyRevenue").alias("Revenue"), F.col("TotalQuantity").alias("Quantity"),
        "Invoices", round2(growth_pct(rev, prev)).alias("GrowthPct"),
    ).orderBy("Year", "Month")


def country_top_products_by_revenue(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products of each country, ties at the edge included."""
    agg = tx.groupBy("Country", *PRODUCT).agg(money_sum().alias("_rev"))
    ranked = agg.withColumn("Rank", F.rank().over(Window.partitionBy("Country").orderBy(F.desc("_rev"))))
    return ranked.where(F.col("Rank") <= k).select(
        "Country", "StockCode", "Description", money_double("_rev").alias("ProductRevenue"), "Rank",
    ).orderBy(F.asc_nulls_last("Country"), "Rank", F.asc_nulls_last("StockCode"), F.asc_nulls_last("Description"))


def country_top_products_by_quantity(tx: DataFrame, k: int = 3, n: int = 30) -> DataFrame:
    """The k best sellers by quantity per country; the first n rows by country."""
    agg = tx.groupBy("Country", *PRODUCT).agg(F.sum("Quantity").alias("TotalQty"))
    ranked = agg.withColumn("ProductRank", F.rank().over(
        Window.partitionBy("Country").orderBy(F.desc("TotalQty"))))
    kept = ranked.where(F.col("ProductRank") <= k)
    return top_n(kept, n, F.asc_nulls_last("Country"), F.asc("ProductRank"), F.asc_nulls_last("StockCode"),
                 F.asc_nulls_last("Description")).select(
        "Country", "StockCode", "Description", "TotalQty", "ProductRank")


def pareto(tx: DataFrame, n: int = 20) -> DataFrame:
    """Top n products by revenue with the cumulative share of all product revenue.

    CumulativePct of a product = revenue of every product earning at least as
    much, over total revenue, so equal revenues share one value.  Only the
    top n and the products tied with them matter: they are collapsed to one
    row per distinct revenue (at most n rows) before the running sum, so no
    window ever sees the full product list.
    """
    products = tx.groupBy(*PRODUCT).agg(money_sum().alias("_rev"))
    order = [F.desc("_rev"), F.asc_nulls_last("StockCode"), F.asc_nulls_last("Description")]
    top = top_n(products, n, *order)
    total = products.agg(F.sum("_rev")).scalar()
    threshold = top.agg(F.min("_rev")).scalar()
    levels = (products.where(F.col("_rev") >= threshold).groupBy("_rev").agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_at_or_above", F.sum(F.col("_rev") * F.col("_cnt")).over(
                  Window.orderBy(F.desc("_rev")).rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    ranked = top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))
    joined = ranked.join(F.broadcast(levels.select("_rev", "_at_or_above")), "_rev")
    pct = share_pct("_at_or_above", total)
    return joined.select("Rank", "StockCode", "Description", round2("_rev").alias("Revenue"),
                         round2(pct).alias("CumulativePct")).orderBy("Rank")
