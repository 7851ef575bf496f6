"""Loading the stored tables a named job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ensure_utc
from tillroll.sources.tables import read_table

# Columns of the stored transactions table.
LEDGER_TABLE = "ledger_lines"


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions (one row per loaded invoice line)."""
    ensure_utc(spark)
    return read_table(spark, folder, LEDGER_TABLE)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)
