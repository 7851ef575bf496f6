"""Topic jobs: publish, replay, parse, ingest, windowed sales, stream statistics,
and scoring requests as they arrive.

Stream jobs read the table folder as a file topic (``<name>*.parquet`` files
of key/value records), drain what is available and stop; their checkpoints
and outputs live below the shared folder, keyed by the topic (folder and
name), so running a job again resumes where it stopped and picks up only the
files added since.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.prepare import clean_ingested, with_calendar
from tillroll.plans.common import ledger, table
from tillroll.plans.models import current_bundle, score_requests, table_key
from tillroll.schemas import SCORING_REQUEST
from tillroll.session import ensure_utc, storage_path
from tillroll.sources.messages import publish_messages, read_message_stream, read_messages, table_stream
from tillroll.sources.tables import table_path
from tillroll.streaming import windows as sw
from tillroll.streaming.late import late_lines, store_late_lines
from tillroll.streaming.parse import LINE_FIELDS, parse_messages
from tillroll.streaming.sinks import append_to_table, latest_per_key, update_log

TOPIC = "line_messages"
TRANSACTION_COLUMNS = LINE_FIELDS + ["Hour", "DayOfWeek", "DayName", "Month", "Year", "WeekOfYear", "Date",
                                     "MonthStr", "ProcessedAt"]


def _topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The file topic as a stream; ``files_per_batch`` replays it as several
    micro-batches (oldest files first) instead of one."""
    ensure_utc(spark)
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else None
    return read_message_stream(spark, folder, TOPIC, format="parquet", options=options)


def topic_id(folder: str, name: str = TOPIC) -> str:
    """Identity of a file topic: its folder and name, not its current files, so a
    topic that grows resumes from its checkpoint instead of starting over."""
    return hashlib.sha256(f"{folder.rstrip('/')}|{name}".encode()).hexdigest()[:16]


def _place(spark: SparkSession, folder: str, job: str, source: str = TOPIC) -> str:
    return storage_path(spark, "streams", job, topic_id(folder, source))


def parse_line_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded, as a batch."""
    return parse_messages(table(spark, folder, TOPIC))


def publish_line_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored transactions as gzip JSON-lines messages; returns what was written."""
    target = storage_path(spark, "topics", table_key(spark, folder), TOPIC, uuid.uuid4().hex)
    publish_messages(ledger(spark, folder), target, format="json", compression="gzip")
    return spark.read.schema("key string, value string").json(target)


def replay_messages(spark: SparkSession, folder: str, max_records: int = 500_000) -> DataFrame:
    ensure_utc(spark)
    return read_messages(spark, table_path(folder, TOPIC), "parquet", max_records)


def ingest_message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain the topic: parse, keep storable lines, add calendar parts, append
    to the transactions table partitioned by Year; returns the table."""
    place = _place(spark, folder, "ingest")
    lines = clean_ingested(parse_messages(_topic_stream(spark, folder, files_per_batch)).drop("partition", "offset"))
    stored = with_calendar(lines).select(*TRANSACTION_COLUMNS)
    append_to_table(stored, f"{place}/transactions", f"{place}/checkpoint", partition_by=["Year"]) \
        .awaitTermination()
    return spark.read.parquet(f"{place}/transactions").select(*TRANSACTION_COLUMNS)


# State store that keeps window state on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _windowed(spark: SparkSession, folder: str, job: str, build, key: list[str], files_per_batch: int | None = None,
              state_store: str | None = None) -> DataFrame:
    """Run a windowed aggregate over the topic into an update log.

    Returns the current row of each ``key``.  ``state_store='rocksdb'`` keeps the
    per-window state in RocksDB rather than on the heap.  The choice is recorded in
    the query's checkpoint when it is first started; the session setting is restored
    afterwards.
    """
    place = _place(spark, folder, job + ("_rocksdb" if state_store == "rocksdb" else ""))
    lines = parse_messages(_topic_stream(spark, folder, files_per_batch))
    previous = spark.conf.get(_PROVIDER_KEY, None)
    if state_store == "rocksdb":
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        update_log(build(lines), f"{place}/updates", f"{place}/checkpoint").awaitTermination()
    finally:
        if state_store == "rocksdb":
            if previous is None:
                spark.conf.unset(_PROVIDER_KEY)
            else:
                spark.conf.set(_PROVIDER_KEY, previous)
    log = spark.read.parquet(f"{place}/updates")
    return latest_per_key(log, key)


def windowed_country_sales(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                           state_store: str | None = None) -> DataFrame:
    customers = _windowed(spark, folder, "customer_windows", sw.customer_window_sales,
                          ["window_start", "Country", "CustomerID"], files_per_batch, state_store)
    return sw.by_country(customers).select(*sw.OUTPUT)


def approx_window_customers(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return _windowed(spark, folder, "approx_windowed", sw.approx_window_customers, ["window_start", "Country"],
                     files_per_batch).select(*sw.OUTPUT)


def late_records(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Records the windowed totals may lack: those earlier than the watermark when they came."""
    place = _place(spark, folder, "late")
    lines = parse_messages(_topic_stream(spark, folder, files_per_batch), keep=("timestamp",))
    store_late_lines(lines, place).awaitTermination()
    return late_lines(spark, place)


def tumbling_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sw.tumbling_country_sales(parse_line_messages(spark, folder))


def stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sw.stream_stats(table(spark, folder, TOPIC))


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests as they arrive with the stored bundle (checkpointed append)."""
    bundle = current_bundle(spark, folder)
    place = storage_path(spark, "streams", "scoring", topic_id(folder, "scoring_requests"), bundle.run_id)
    requests = table_stream(spark.readStream.format("parquet").schema(SCORING_REQUEST), folder, "scoring_requests")
    append_to_table(score_requests(bundle, requests), f"{place}/scores", f"{place}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{place}/scores").select("request_id", "received_at", "predicted_quantity")
