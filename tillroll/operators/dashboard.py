"""Every dashboard panel for every choice of country and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_double, money_sum

ALL_COUNTRIES, ALL_YEARS = "All Countries", "All"
SLICE = ["CountryFilter", "YearFilter"]
TOP_COUNTRIES, TOP_PRODUCTS = 15, 10


def _sliced(totals: DataFrame, panels: Column) -> DataFrame:
    """Totals of each panel item in each slice that it belongs to."""
    countries = F.array_compact(F.array(F.lit(ALL_COUNTRIES), F.col("Country")))
    return (totals.withColumn("CountryFilter", F.explode(countries))
            .withColumn("YearFilter", F.explode(F.array(F.lit(ALL_YEARS), F.col("_year"))))
            .select(*SLICE, F.explode(panels).alias("_p"), "_rev", "_qty", "_lines")
            .groupBy(*SLICE, "_p.Panel", "_p.Item", "_p.Detail")
            .agg(F.sum("_rev").alias("_rev"), F.sum("_qty").alias("Quantity"), F.sum("_lines").alias("Lines")))


def _item(panel: str, item: str | Column, detail: str | Column | None = None) -> Column:
    detail = F.lit(None).cast("string") if detail is None else detail
    return F.struct(F.lit(panel).alias("Panel"), (F.col(item) if isinstance(item, str) else item).alias("Item"),
                    (F.col(detail) if isinstance(detail, str) else detail).alias("Detail"))


def dashboard_slices(tx: DataFrame) -> DataFrame:
    """Daily, monthly, weekday-hour, country and product figures per country and year filter.

    Lines are summed once per country and hour and once per country, year and product;
    only those totals are copied to the up to four slices they belong to.
    """
    sums = [money_sum().alias("_rev"), F.sum("Quantity").alias("_qty"), F.count(F.lit(1)).alias("_lines")]
    year = F.date_format("InvoiceDate", "yyyy").alias("_year")
    hours = tx.groupBy("Country", year, F.date_trunc("hour", "InvoiceDate").alias("_at")).agg(*sums)
    times = _sliced(hours, F.array(
        _item("daily", F.date_format("_at", "yyyy-MM-dd")), _item("month", F.date_format("_at", "yyyy-MM")),
        _item("heatmap", F.date_format("_at", "EEEE"), F.date_format("_at", "HH")), _item("country", "Country")))
    products = _sliced(tx.groupBy("Country", year, "StockCode", "Description").agg(*sums),
                       F.array(_item("product", "StockCode", "Description")))

    best = Window.partitionBy(*SLICE).orderBy(F.desc("_rev"), F.asc_nulls_last("Item"), F.asc_nulls_last("Detail"))

    def top(panel: DataFrame, n: int) -> DataFrame:
        return panel.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= n).drop("_place")

    week = Window.partitionBy(*SLICE).orderBy("Item").rowsBetween(-6, Window.currentRow)
    daily = times.where("Panel = 'daily'").withColumn(
        "MA7", money_double(F.sum("_rev").over(week)) / F.count(F.lit(1)).over(week))
    rest = times.where("Panel IN ('month', 'heatmap')").unionByName(top(times.where("Panel = 'country'"), TOP_COUNTRIES)) \
        .unionByName(top(products, TOP_PRODUCTS))
    return daily.unionByName(rest, allowMissingColumns=True).select(
        *SLICE, "Panel", "Item", "Detail", money_double("_rev").alias("Revenue"), "Quantity", "Lines", "MA7")
