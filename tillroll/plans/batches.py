"""Sales lines delivered in batches: each is stored once, and the marts follow.

Below a folder, ``lines`` holds the transactions, ``invoice_days`` the state from which
marts are computed (:mod:`tillroll.operators.marts`) and ``daily`` the rows of the daily
mart that each batch changed.  A load writes all three under a number of its own and then
adds one row to ``loaded``.  Readers take only the loads named there, so a load that
fails half-way leaves no trace, and sending the batch again completes it.
One process loads at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.session import ensure_utc
from tillroll.streaming.sinks import latest_per_key

RECORD = "Batch string, Load string, Lines bigint, LoadedAt timestamp"


def loaded_batches(spark: SparkSession, place: str) -> DataFrame:
    """One row per stored batch: ``Batch, Load, Lines, LoadedAt``."""
    try:
        return spark.read.schema(RECORD).parquet(f"{place}/loaded")
    except AnalysisException:  # nothing loaded yet
        return spark.createDataFrame([], RECORD)


def _stored(spark: SparkSession, place: str, table: str) -> DataFrame:
    """The rows of all complete loads, with their ``Load``.  The driver holds one name per batch."""
    return _loads(spark, place, table, [row.Load for row in loaded_batches(spark, place).select("Load").collect()])


def _loads(spark: SparkSession, place: str, table: str, loads: list[str]) -> DataFrame:
    if not loads:
        raise FileNotFoundError(f"no batch loaded under {place}")
    reader = spark.read.option("basePath", f"{place}/{table}")
    if table == "invoice_days":  # an empty batch has no files to tell
        reader = reader.schema(f"{marts.STATE}, Load string")
    return reader.parquet(*[f"{place}/{table}/Load={load}" for load in loads])


def load_batch(spark: SparkSession, place: str, name: str, lines: DataFrame) -> bool:
    """Append a batch to the stored transactions and bring the daily mart up to date.

    False, and nothing is done, if a batch of this name is stored already.  The mart's
    rows are recomputed for the days in the batch alone, from their state; the older
    transactions aren't read.
    """
    ensure_utc(spark)
    before = {row.Batch: row.Load for row in loaded_batches(spark, place).collect()}
    if name in before:
        return False
    load = dt.datetime.now(dt.timezone.utc).strftime("at%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:6]
    lines.write.parquet(f"{place}/lines/Load={load}")
    marts.invoice_days(spark.read.parquet(f"{place}/lines/Load={load}")).write.parquet(f"{place}/invoice_days/Load={load}")
    days = _loads(spark, place, "invoice_days", [load]).groupBy("Date").agg(F.sum("Lines").alias("Lines"))
    dates = [row.Date for row in days.select("Date").collect()]  # a calendar's worth; the filter skips files of other times
    mart = marts.daily_mart(_loads(spark, place, "invoice_days", [load, *before.values()]).where(F.col("Date").isin(dates)))
    days.join(mart, "Date").select(F.lit(name).alias("Batch"), "Date", "Lines", "DailyRevenue", "DailyTx", "DailyCust") \
        .write.parquet(f"{place}/daily/Load={load}")
    _loads(spark, place, "daily", [load]).agg(
        F.lit(name).alias("Batch"), F.lit(load).alias("Load"), F.coalesce(F.sum("Lines"), F.lit(0)).alias("Lines"),
        F.current_timestamp().alias("LoadedAt")).write.mode("append").parquet(f"{place}/loaded")
    return True


def transactions(spark: SparkSession, place: str) -> DataFrame:
    """All lines loaded so far."""
    return _stored(spark, place, "lines").drop("Load")


def daily_changes(spark: SparkSession, place: str) -> DataFrame:
    """``Batch, Date, Lines`` and the mart's figures for the day right after the batch: ``DailyRevenue, DailyTx, DailyCust``."""
    return _stored(spark, place, "daily").drop("Load")


def daily_mart(spark: SparkSession, place: str) -> DataFrame:
    """The daily mart as it is now."""
    return latest_per_key(_stored(spark, place, "daily"), ["Date"], "Load").drop("Batch", "Lines").orderBy("Date")


def mart_state(spark: SparkSession, place: str) -> DataFrame:
    """State of all lines loaded so far, for the marts of :mod:`tillroll.operators.marts`."""
    return _stored(spark, place, "invoice_days").drop("Load")
