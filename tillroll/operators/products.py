"""Products bought together, and the profit made on each product."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.functions.money import line_units, money_double, price_units, units_to_money

# Products of one basket that a task pairs with the rest of the basket at a time.
BASKET_BLOCK = 500


def basket_pairs(tx: DataFrame) -> DataFrame:
    """Pairs of products that share an invoice, with support and lift.

    A large basket is dealt to blocks of about ``BASKET_BLOCK`` products. Every product
    meets each block once, so no task holds all pairs of a huge invoice and none is lost.
    """
    items = tx.select("InvoiceNo", "StockCode").where("InvoiceNo IS NOT NULL AND StockCode IS NOT NULL").distinct()
    sizes = items.groupBy("InvoiceNo").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).cast("int").alias("_blocks"))
    baskets = items.join(sizes, "InvoiceNo")
    first = baskets.select("InvoiceNo", F.col("StockCode").alias("ProductA"),
                           F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    second = baskets.select("InvoiceNo", F.col("StockCode").alias("ProductB"),
                            F.pmod(F.hash("StockCode"), F.col("_blocks")).alias("_block"))
    pairs = first.join(second, ["InvoiceNo", "_block"]).where("ProductA < ProductB") \
        .groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("Together"))
    bought = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n"))
    invoices = tx.agg(F.count_distinct("InvoiceNo")).scalar()
    together, a, b = (F.col(c).cast("double") for c in ("Together", "InvoicesA", "InvoicesB"))
    return (pairs.join(bought.select(F.col("StockCode").alias("ProductA"), F.col("_n").alias("InvoicesA")), "ProductA")
            .join(bought.select(F.col("StockCode").alias("ProductB"), F.col("_n").alias("InvoicesB")), "ProductB")
            .withColumn("_all", invoices)
            .select("ProductA", "ProductB", "Together", "InvoicesA", "InvoicesB",
                    (together / F.col("_all")).alias("Support"), (together * F.col("_all") / (a * b)).alias("Lift")))


def profit_report(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per product, with each sale costed at the latest
    goods received before it.

    Lines are first summed per product and moment. Costs are then carried forward within
    a product's month, which starts with the last cost of the months before, so the
    history of a product is never sorted in one task.
    """
    code = F.translate("StockCode", string.ascii_lowercase, string.ascii_uppercase).alias("StockCode")
    received = (receipts.where(F.col("UnitCost").isNotNull())
                .groupBy(code, F.col("received_at").alias("_at"))
                .agg(F.max_by(price_units("UnitCost"), "receipt_id").alias("_cost")))
    sold = tx.groupBy(code, F.col("InvoiceDate").alias("_at")).agg(
        F.sum("Quantity").cast("decimal(20,0)").alias("_qty"), F.sum(line_units().cast("decimal(20,0)")).alias("_rev"))
    events = sold.withColumn("_sale", F.lit(True)).unionByName(
        received.withColumn("_sale", F.lit(False)), allowMissingColumns=True).withColumn("Month", month_label("_at"))

    earlier = Window.partitionBy("StockCode").orderBy("Month").rowsBetween(Window.unboundedPreceding, -1)
    opening = events.groupBy("StockCode", "Month").agg(
        F.max_by("_cost", F.when(F.col("_cost").isNotNull(), F.col("_at"))).alias("_last")).select(
        "StockCode", "Month", F.last("_last", ignorenulls=True).over(earlier).alias("_opening"))
    so_far = Window.partitionBy("StockCode", "Month").orderBy("_at", "_sale") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    costed = events.withColumn("_cost", F.last("_cost", ignorenulls=True).over(so_far)) \
        .join(opening, ["StockCode", "Month"]).where("_sale") \
        .withColumn("_cost", F.coalesce("_cost", "_opening"))

    known, none = F.col("_cost").isNotNull(), F.lit(0).cast("decimal(28,4)")
    sums = costed.groupBy("StockCode", "Month").agg(
        F.coalesce(units_to_money(F.sum(F.when(known, F.col("_rev")))), none).alias("_revenue"),
        F.coalesce(units_to_money(F.sum(F.col("_qty") * F.col("_cost").cast("decimal(18,0)"))), none).alias("_spent"),
        F.coalesce(units_to_money(F.sum(F.when(~known, F.col("_rev")))), none).alias("_uncosted"))
    profit = (F.col("_revenue") - F.col("_spent")).cast("double")
    return sums.select(
        "StockCode", "Month", money_double("_revenue").alias("Revenue"), money_double("_spent").alias("Cost"),
        profit.alias("Profit"), F.try_divide(F.lit(100.0) * profit, money_double("_revenue")).alias("MarginPct"),
        money_double("_uncosted").alias("UncostedRevenue"))
