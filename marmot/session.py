"""Spark session helpers and the shared work folder.

Jobs that must materialise a table (a loaded collection, a checkpointed
iteration, a quarantine table) write it below the shared folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be set; a
local session without one gets a fresh temporary folder so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marmot", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (sale dates and birth years are UTC calendar
    values), adaptive execution with skew-join splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for materialised tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local session a
    temporary folder is created and registered; on a cluster an unset value
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="marmot-")
        sc.setCheckpointDir(current)
        spark.conf.set(_CHECKPOINT_KEY, current)
        current = sc.getCheckpointDir() or current
    return current


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one job's output."""
    base = shared_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")
