"""Named tables in a folder, and overwrite writers that keep readers safe.

A table folder holds one Parquet data set per table name (``<folder>/<name>.parquet``,
a file or a directory of part files).  ``format`` stays a parameter so the same
calls work for any file-based source Spark has a connector for.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, folder: str, name: str, format: str = "parquet", schema=None) -> DataFrame:
    """Scan one named table; filters and projections push down into the scan."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    suffix = ".parquet" if format == "parquet" else ""
    return reader.load(table_path(folder, name, suffix))


def qualified_path(spark: SparkSession, path: str) -> str:
    """A path with its file system and, if it was relative, the working folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(target).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files, on any file system Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, length, modificationTime`` of a table's data files; their content isn't read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def table_snapshot(spark: SparkSession, path: str) -> str:
    """Identity of a table's present content: a digest of its data files' names, sizes and times.

    Any file added, removed or rewritten changes it.  Only the listing is read, and
    Spark's file source lists large tables on the executors.
    """
    files = table_files(spark, path).agg(
        F.count(F.lit(1)), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    return hashlib.sha256(repr(tuple(files.first())).encode()).hexdigest()[:16]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", format: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write a table.  The default refuses to replace existing data; pass
    ``mode='append'`` to add to it, or use :func:`publish_table` to replace a
    table for readers without deleting the old version."""
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


_VERSION = "version="


def _newest_version(spark: SparkSession, base: str) -> int | None:
    """The newest folder under ``base`` that holds Spark's commit marker, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(base)
    files = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(root):
        return None
    names = [entry.getPath().getName() for entry in files.listStatus(root)]
    numbers = sorted((int(n[len(_VERSION):]) for n in names if n.startswith(_VERSION)), reverse=True)
    return next((n for n in numbers if files.exists(path(f"{base.rstrip('/')}/{_VERSION}{n}/_SUCCESS"))), None)


def publish_table(df: DataFrame, base: str, format: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Replace a table without a window in which readers see half a table.

    Each run writes a new ``version=N`` folder (N is the publish time in
    microseconds, so versions only grow and never collide with a failed
    attempt); Spark commits it only when the whole job succeeds, and readers
    always take the newest committed version.  A failed run therefore leaves
    the previous version readable.  Older versions stay in place for audit
    and rollback.
    """
    path = f"{base.rstrip('/')}/version={time.time_ns() // 1000}"
    write_table(df, path, "errorifexists", format, partition_by)
    return path


def read_published(spark: SparkSession, base: str, format: str = "parquet") -> DataFrame:
    """Read the newest committed version written by :func:`publish_table`."""
    newest = _newest_version(spark, base)
    if newest is None:
        raise FileNotFoundError(f"no published version under {base}")
    return spark.read.format(format).load(f"{base.rstrip('/')}/version={newest}")


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Expose DataFrames to SQL under their names; returns the catalogue listing."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql("SHOW TABLES")
