"""Records that reach a topic too late for its event-time windows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATE = ["partition", "offset", "InvoiceDate", "Country", "Revenue", "Watermark"]
_ORDER = ["timestamp", "partition", "offset"]


def with_record_watermark(lines: DataFrame, before=None, delay: str = "10 minutes") -> DataFrame:
    """``Watermark`` of every line: the latest InvoiceDate among all lines before it, less ``delay``.

    Lines come in order of timestamp, partition and offset; ``before`` is the latest
    InvoiceDate of earlier ones.  The running maximum is taken over seconds of broker
    time, a small table, and within each second, so no task sorts the whole topic.
    """
    second = F.date_trunc("second", "timestamp")
    seconds = lines.groupBy(second.alias("_second")).agg(F.max("InvoiceDate").alias("_latest"))
    earlier = F.max("_latest").over(Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1))
    seconds = seconds.select("_second", F.greatest(earlier, F.lit(before).cast("timestamp")).alias("_earlier"))
    same = Window.partitionBy("_second").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("_earlier", F.max("InvoiceDate").over(same))
    return (lines.withColumn("_second", second).join(seconds, "_second")
            .withColumn("Watermark", seen - F.expr(f"INTERVAL {delay}")).drop("_second", "_earlier"))


def store_late_lines(lines: DataFrame, path: str, delay: str = "10 minutes") -> StreamingQuery:
    """Append the lines of a stream that are earlier than their watermark to ``path``/late.

    Every micro-batch also notes its latest InvoiceDate, from which the next one goes on:
    where the stream is cut makes no difference.  A micro-batch repeated after a failure
    finds what those before it noted, so it writes the same rows; :func:`late_lines`
    counts them once.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            noted = spark.read.parquet(f"{path}/progress").where(F.col("Batch") < batch_id).agg(F.max("Latest")).first()[0]
        except AnalysisException:  # the first one
            noted = None
        batch = batch.persist()
        try:
            late = with_record_watermark(batch, noted, delay).where("InvoiceDate < Watermark").select(*LATE)
            late.write.mode("append").parquet(f"{path}/late")
            batch.agg(F.lit(batch_id).cast("bigint").alias("Batch"), F.max("InvoiceDate").alias("Latest")) \
                .write.mode("append").parquet(f"{path}/progress")
        finally:
            batch.unpersist()

    return lines.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(store).trigger(availableNow=True).start()


def late_lines(spark, path: str) -> DataFrame:
    """The late lines stored so far, each record once."""
    return spark.read.parquet(f"{path}/late").distinct()
