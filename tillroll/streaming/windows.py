"""Event-time window aggregates per country, for streams and for batches.

Sliding windows put each line in size/slide windows.  Exact distinct
customers on a stream keep one set per window and country in state until the
watermark passes the window's end; the approximate variant keeps a fixed-size
HyperLogLog sketch instead, bounding state whatever the customer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, round2

OUTPUT = ["window_start", "window_end", "Country", "HourlyRevenue", "TransactionCount", "UniqueCustomers"]


def _customers(mode: str, rsd: float) -> Column:
    if mode == "exact_stream":
        return F.size(F.collect_set("CustomerID"))
    if mode == "approx":
        return F.approx_count_distinct("CustomerID", rsd)
    return F.count_distinct("CustomerID")


def country_window_sales(lines: DataFrame, size: str = "1 hour", slide: str | None = "30 minutes",
                         customers: str = "exact_stream", rsd: float = 0.02) -> DataFrame:
    """Per window and Country: revenue (exact, to cents), lines with an invoice
    number and distinct customers.  Lines without an event time fall in no window."""
    win = F.window("InvoiceDate", size, slide) if slide else F.window("InvoiceDate", size)
    agg = lines.groupBy(win.alias("w"), "Country").agg(
        money_sum().alias("_rev"), F.count("InvoiceNo").alias("TransactionCount"),
        _customers(customers, rsd).alias("UniqueCustomers"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Country",
                      round2(F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,4)"))).alias("HourlyRevenue"),
                      "TransactionCount", F.col("UniqueCustomers").cast("bigint").alias("UniqueCustomers"))


def windowed_country_sales(lines: DataFrame, size: str = "1 hour", slide: str = "30 minutes",
                           delay: str = "10 minutes") -> DataFrame:
    """Sliding windows on a stream with an event-time watermark of ``delay``.

    Lines later than the watermark for a window that is already closed are
    dropped by Spark; the state of a window is evicted once the watermark
    passes its end.
    """
    return country_window_sales(lines.withWatermark("InvoiceDate", delay), size, slide, "exact_stream")


def customer_window_sales(lines: DataFrame, size: str = "1 hour", slide: str = "30 minutes",
                          delay: str = "10 minutes") -> DataFrame:
    """Sales per sliding window, country and customer on a stream.

    State is one small row per customer seen in a window, spread over all tasks, however
    many customers a country has.  :func:`by_country` sums the result.
    """
    return lines.withWatermark("InvoiceDate", delay).groupBy(
        F.window("InvoiceDate", size, slide).alias("w"), "Country", "CustomerID").agg(
        money_sum().alias("Revenue"), F.count("InvoiceNo").alias("Lines")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Country", "CustomerID",
        "Revenue", "Lines")


def by_country(customers: DataFrame) -> DataFrame:
    """Window totals per country from one current row per window, country and customer."""
    return customers.groupBy("window_start", "window_end", "Country").agg(
        round2(F.coalesce(F.sum("Revenue"), F.lit(0).cast("decimal(28,4)"))).alias("HourlyRevenue"),
        F.sum("Lines").alias("TransactionCount"), F.count("CustomerID").alias("UniqueCustomers"))


def approx_window_customers(lines: DataFrame, size: str = "1 hour", slide: str = "30 minutes",
                            delay: str = "10 minutes", rsd: float = 0.02) -> DataFrame:
    """As windowed_country_sales with an approximate distinct-customer count."""
    return country_window_sales(lines.withWatermark("InvoiceDate", delay), size, slide, "approx", rsd)


def tumbling_country_sales(lines: DataFrame, size: str = "1 hour") -> DataFrame:
    """Non-overlapping windows over every line (batch; no lateness rule)."""
    return country_window_sales(lines, size, None, "exact")


def stream_stats(records: DataFrame, interval: str = "1 minute", seconds: float = 60.0) -> DataFrame:
    """Records per topic partition per ``interval`` of broker time, and per second."""
    agg = records.groupBy(F.window("timestamp", interval).alias("w"), "partition").agg(
        F.count(F.lit(1)).alias("Messages"))
    return agg.select(F.col("w.start").alias("window_start"), "partition", "Messages",
                      (F.col("Messages") / F.lit(seconds)).alias("PerSecond"))
