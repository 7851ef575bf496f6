"""Declared schemas; nothing in the package relies on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
             "double": DoubleType(), "timestamp": TimestampType(), "binary": BinaryType()}
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# The raw export as written: every column is text.
RAW_EXPORT = _struct(
    "Invoice string, StockCode string, Description string, Quantity string, "
    "InvoiceDate string, Price string, Customer_ID string, Country string")

# A clean invoice line, also the decoded message value.
CLEAN_LINE = _struct(
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string, Revenue double")

# Stored transactions as loaded by intake.
LEDGER = _struct(
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string, ProcessedAt timestamp")

# Records of the invoice-line topic, as a message source delivers them.
TOPIC_RECORD = _struct(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int")

# The ten model inputs, in order, and the target.
FEATURES = ["Year", "Month", "WeekOfYear", "DayOfWeek", "AvgUnitPrice", "NumInvoices",
            "UniqueCustomers", "TotalRevenue", "StockCode_idx", "Country_idx"]
TARGET = "TotalQuantity"

# Key of a demand-feature row.
FEATURE_KEY = ["StockCode", "Country", "Year", "Month", "WeekOfYear", "DayOfWeek"]

# Feature row sent for scoring.
SCORING_REQUEST = _struct(
    "request_id bigint, received_at timestamp, Year int, Month int, WeekOfYear int, "
    "DayOfWeek int, AvgUnitPrice double, NumInvoices int, UniqueCustomers int, "
    "TotalRevenue double, StockCode_idx int, Country_idx int")
