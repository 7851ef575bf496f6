"""Session settings the operators rely on, and the shared storage folder."""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_STORAGE_KEY = "spark.checkpoint.dir"
# Runtime setting that names the storage folder, before the cluster's own.
ROOT_KEY = "tillroll.storage.root"


def ensure_utc(spark: SparkSession) -> None:
    """Calendar parts are defined in UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for stored tables, models and checkpoints.

    ``tillroll.storage.root`` names it where it is set, else ``spark.checkpoint.dir``
    (a static setting of the cluster, read here and never changed).  Where both are
    unset, a local session uses a per-user folder under the local temporary directory
    and records it, so later calls agree; it persists, so stored models are found again
    by the next process.  On a cluster executors don't share such a folder: that raises.
    """
    root = (spark.conf.get(ROOT_KEY, None) or spark.sparkContext.getConf().get(_STORAGE_KEY, None)
            or spark.conf.get(_STORAGE_KEY, None))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_STORAGE_KEY} or {ROOT_KEY} to a folder that all executors share")
        root = os.path.join(tempfile.gettempdir(), f"tillroll-{getpass.getuser()}")
        os.makedirs(root, exist_ok=True)
        spark.conf.set(ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder, for results that are used several times.

    Later steps read them back instead of repeating the work, and after a lost executor
    nothing before them is run again.
    """
    path = storage_path(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, under this package's own subfolder and
    version: stored models, tables and checkpoints written by one version are
    never picked up by another."""
    from tillroll import __version__
    return "/".join([shared_root(spark), "tillroll", __version__, *parts])
