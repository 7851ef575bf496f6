"""Feature table and dashboard marts that follow a growing transactions table.

Each refresh reads the data files that came since the last one, stores their mergeable
state (:mod:`tillroll.operators.marts`) under a name of its own, and computes the marts
from the states of all files.  Demand features are computed anew for the days in the new
files alone.  The list of files is published last: a refresh that fails before it is
repeated whole by the next one.  If a known file was changed or removed, everything is
built from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import features, marts
from tillroll.sources.tables import is_folder, publish_table, read_published, table_files

# State name -> builder from lines.
STATES = {
    "invoice_days": marts.invoice_days,
    "hour_sums": marts.hour_sums,
    "product_sums": marts.product_sums,
    "product_invoices": lambda lines: features.product_invoices(lines).sortWithinPartitions("Date"),  # found by day later
}
# Mart name -> state and builder.
MARTS = {
    "daily": ("invoice_days", marts.daily_mart),
    "country": ("invoice_days", lambda state: marts.country_mart(state, n=15)),
    "product": ("product_sums", lambda state: marts.top_products(state, n=20)),
    "weekday_hour": ("hour_sums", marts.sales_heatmap),
    "month": ("invoice_days", marts.monthly_mart),
}
FILE = ["path", "length", "modificationTime"]


def _known_files(spark: SparkSession, place: str, now: DataFrame) -> DataFrame | None:
    """The files of the last refresh, with its feature table; None if there was none or one of them has changed."""
    try:
        known = read_published(spark, f"{place}/files")
    except FileNotFoundError:
        return None
    return known if known.join(now, FILE, "left_anti").isEmpty() else None


def _read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(spark.read.parquet(table).schema)
    if is_folder(spark, table):
        reader = reader.option("basePath", table)  # keeps partition columns
    return reader.parquet(*paths)


def refresh(spark: SparkSession, table: str, place: str) -> DataFrame:
    """Bring features and marts below ``place`` up to date with ``table``; returns the features."""
    now = table_files(spark, table)
    known = _known_files(spark, place, now)
    new = now if known is None else now.join(known, FILE, "left_anti")
    paths = [row.path for row in new.select("path").collect()]  # names only, as Spark's own listing holds them
    if known is not None and not paths:
        return read_published(spark, f"{place}/features")

    load = uuid.uuid4().hex
    lines = _read_files(spark, table, paths) if paths else spark.read.parquet(table)
    for name, build in STATES.items():
        build(lines).write.parquet(f"{place}/state/{name}/{load}")
    loads = [load] + ([row.Load for row in known.select("Load").distinct().collect()] if known is not None else [])
    states = {name: spark.read.parquet(*[f"{place}/state/{name}/{one}" for one in loads]) for name in STATES}

    invoices = states["product_invoices"]
    if known is None:
        feature_table = features.feature_rows(features.product_days(invoices))
    else:
        days = spark.read.parquet(f"{place}/state/invoice_days/{load}").select("Date").distinct()
        calendar = days.select(*[part.alias(name) for name, part in features.calendar_of().items()])
        touched = invoices.where(F.col("Date").isin([row.Date for row in days.collect()]))  # a calendar's worth
        before = spark.read.parquet(known.select("Features").first()[0])
        feature_table = before.join(calendar, calendar.columns, "left_anti").select(before.columns).unionByName(
            features.feature_rows(features.product_days(touched)))
    written = publish_table(feature_table, f"{place}/features")
    for name, (state, build) in MARTS.items():
        publish_table(build(states[state]), f"{place}/marts/{name}")

    files = new.withColumn("Load", F.lit(load))
    files = files if known is None else known.select(files.columns).unionByName(files)
    publish_table(files.withColumn("Features", F.lit(written)), f"{place}/files")
    return read_published(spark, f"{place}/features")
