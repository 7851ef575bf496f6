"""Products under one code and name, and what is left of the goods received."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_double, money_sum


def product_code():
    """The stock code with A-Z in upper case: codes differ in nothing else by accident."""
    return F.translate("StockCode", string.ascii_lowercase, string.ascii_uppercase)


def product_master(tx: DataFrame) -> DataFrame:
    """One row per product: its code, its usual description, how many ways it is written, and its sales.

    Lines are added up by code and description as written first, so a product that
    holds a tenth of all lines meets in a few rows.
    """
    written = tx.groupBy("StockCode", "Description").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("Quantity").alias("_quantity"), money_sum().alias("_revenue"),
        F.min(F.to_date("InvoiceDate")).alias("_first"), F.max(F.to_date("InvoiceDate")).alias("_last"))
    named = written.groupBy(product_code().alias("StockCode"), "Description").agg(
        F.count(F.lit(1)).alias("_ways"), F.sum("_lines").alias("_lines"), F.sum("_quantity").alias("_quantity"),
        F.sum("_revenue").alias("_revenue"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    usual = F.min(F.when(F.col("Description").isNotNull(), F.struct((-F.col("_lines")).alias("n"), "Description")))
    return named.groupBy("StockCode").agg(
        usual["Description"].alias("Description"), F.sum("_ways").alias("Spellings"), F.sum("_lines").alias("Lines"),
        F.sum("_quantity").alias("Quantity"), money_double(F.sum("_revenue")).alias("Revenue"),
        F.min("_first").alias("FirstSold"), F.max("_last").alias("LastSold"))


def restated_lines(tx: DataFrame, products: DataFrame) -> DataFrame:
    """The lines with the code and description of their product, columns as before."""
    known = products.select(F.col("StockCode").alias("_code"), F.col("Description").alias("_name"))
    joined = tx.withColumn("StockCode", product_code()).join(known, F.col("StockCode").eqNullSafe(F.col("_code")), "left")
    return joined.select(*[F.col("_name").alias(c) if c == "Description" else F.col(c) for c in tx.columns])


def stock_ageing(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lots with units left when a product's sales use up its lots in order of arrival, with value and age.

    Only totals per product are taken from the sales, and a product's lots are far
    fewer than its sales.
    """
    lots = receipts.where("Quantity > 0").dropDuplicates(["receipt_id"]).withColumn("_code", product_code())
    sold = tx.where("Quantity > 0").groupBy(product_code().alias("_code")).agg(F.sum("Quantity").alias("_sold"))
    upto = F.sum("Quantity").over(Window.partitionBy("_code").orderBy("received_at", "receipt_id")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    today = tx.agg(F.max(F.to_date("InvoiceDate"))).scalar()
    left = F.least("Quantity", F.col("_upto") - F.coalesce("_sold", F.lit(0)))
    return (lots.withColumn("_upto", upto).join(sold, "_code", "left").withColumn("UnitsLeft", left).where("UnitsLeft > 0")
            .withColumn("_today", today)
            .select("receipt_id", "StockCode", "received_at", "UnitsLeft", (F.col("UnitsLeft") * F.col("UnitCost")).alias("StockValue"),
                    F.date_diff("_today", F.to_date("received_at")).alias("AgeDays")))
