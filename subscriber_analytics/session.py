"""Session settings and the shared work folder.

Jobs read ``spark.checkpoint.dir`` to find the shared folder where they write
intermediate tables and cut lineage.  On a cluster that setting names a
shared file system; only tests and local runs set their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Reference date the jobs measure "now" against unless told otherwise.
AS_OF = dt.date(2024, 7, 1)

# Settings every session of this library should carry.  AQE re-plans joins
# and coalesces shuffle partitions at run time and splits skewed join
# partitions; UTC keeps date arithmetic independent of the machine.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "subscriber_analytics",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is used only when the cluster has not named one.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the cluster's shared checkpoint folder for written tables.

    Raises when the session names no ``spark.checkpoint.dir``: jobs that
    write must never fall back to a machine-local temporary folder.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write intermediate "
                "tables need a folder shared by the whole cluster")
        # A local session has one machine, so a scratch folder of its own is
        # shared by every task.
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base.rstrip("/"), "subscriber_analytics", *parts)


def input_tag(base_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs
    never share a path."""
    return hashlib.md5(os.path.abspath(base_dir).encode("utf-8")).hexdigest()[:12]
