"""Weekly demand forecasts that use earlier weeks only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import computed_once

# Numbers of past weeks whose mean demand may serve as the forecast.
SPANS = [1, 2, 4, 8, 13, 26, 52]


def weekly_demand(tx: DataFrame) -> DataFrame:
    """Units per product, country and week (its Monday), 0 for weeks without lines, from the
    first week with lines to the last week that the table covers whole.

    ``_test`` marks the weeks after the first four fifths of the whole weeks; ``_whole``
    marks weeks that the table covers from Monday to Sunday.
    """
    series = ["StockCode", "Country"]
    day = F.to_date("InvoiceDate")
    sold = computed_once(tx.groupBy(*series, F.to_date(F.date_trunc("week", "InvoiceDate")).alias("Week")).agg(
        F.sum("Quantity").alias("Actual"), F.min(day).alias("_first"), F.max(day).alias("_last")))
    span = sold.agg(F.next_day(F.date_sub(F.min("_first"), 1), "Mon").alias("first"), F.max("_last").alias("last"))
    sold = sold.drop("_first", "_last")
    weeks = F.expr("(date_diff(last, first) + 1) DIV 7")
    bounds = span.select(F.struct(
        "first", F.expr("date_add(first, CAST(7 * ({0} - 1) AS INT))".format("((date_diff(last, first) + 1) DIV 7)"))
        .alias("last"), F.date_add("first", (F.floor(weeks * 4 / 5) * 7).cast("int")).alias("test"))).scalar()
    empty = sold.groupBy(*series).agg(F.min("Week").alias("_from")).withColumn("_b", bounds) \
        .where("_from <= _b.last") \
        .select(*series, F.explode(F.expr("sequence(_from, _b.last, INTERVAL 7 DAYS)")).alias("Week"),
                F.lit(0).cast("bigint").alias("Actual"))
    return sold.unionByName(empty).groupBy(*series, "Week").agg(F.sum("Actual").alias("Actual")) \
        .withColumn("_b", bounds).where("Week <= _b.last") \
        .select(*series, "Week", "Actual", F.expr("Week >= _b.test").alias("_test"),
                F.expr("Week >= _b.first").alias("_whole"))


def forecast_backtest(tx: DataFrame) -> DataFrame:
    """Forecast each later week of every product and country from the weeks before it.

    The forecast is the mean demand of the last weeks. How many weeks is learned: the
    number with the least squared error over the training weeks. ``Naive`` repeats the
    week before.
    """
    past = Window.partitionBy("StockCode", "Country").orderBy("Week")
    means = [F.greatest(F.avg("Actual").over(past.rowsBetween(-n, -1)), F.lit(0.0)) for n in SPANS]
    known = computed_once(weekly_demand(tx).select("*", F.lag("Actual").over(past).alias("Naive"), F.array(*means).alias("_means")) \
        .where(F.col("Naive").isNotNull()))
    errors = known.where("_whole AND NOT _test").agg(*[
        F.round(F.avg(F.pow(F.col("Actual") - F.col("_means")[i], F.lit(2))), 6).alias(f"e{i}")
        for i in range(len(SPANS))])
    best = errors.select(F.array_min(F.array(*[
        F.struct(F.coalesce(f"e{i}", F.lit(0.0)), F.lit(i).alias("i")) for i in range(len(SPANS))]))["i"]).scalar()
    return known.where("_test").withColumn("_i", best).select(
        "StockCode", "Country", "Week", "Actual", "Naive", F.col("_means")[F.col("_i")].alias("Prediction"))
