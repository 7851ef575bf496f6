"""Read-only SQL over registered tables.

A caller's text is only ever executed as a subquery of a SELECT, so anything
that is not a single query (DDL, inserts, several statements) fails to parse
and nothing runs.  Without a LIMIT of its own the result is capped at a
default row count, and floating-point columns are rounded for display.

This is a guard against accidents, not a sandbox: a query can still read any
path the session can (``parquet.`/path```) and call functions such as
``reflect``.  Run untrusted text only in a session whose access is limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Nodes that may stand above a query's own limit in its parsed plan.
_ABOVE_LIMIT = {"UnresolvedWith", "SubqueryAlias"}


class RejectedQuery(ValueError):
    """The text is not a single read-only query."""


def _has_own_limit(spark: SparkSession, text: str) -> bool:
    """Whether the outermost query limits its rows, read from Spark's parsed plan."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    while plan.nodeName() in _ABOVE_LIMIT:
        plan = plan.children().head()
    return plan.nodeName() in ("GlobalLimit", "LocalLimit", "Offset")


def run_select(spark: SparkSession, sql: str, default_limit: int = 20, digits: int = 2) -> DataFrame:
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise RejectedQuery("empty query")
    try:
        df = spark.sql(f"SELECT * FROM (\n{text}\n) AS user_query")
    except Exception as e:
        raise RejectedQuery(f"not a single read-only query: {e}") from e
    if not _has_own_limit(spark, text):
        df = df.limit(default_limit)
    rounded = [F.round(F.col(f"`{f.name}`"), digits).alias(f.name)
               if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
               for f in df.schema.fields]
    return df.select(*rounded)
