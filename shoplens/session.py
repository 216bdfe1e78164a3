"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoplens", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Event times are compared and printed in UTC, adaptive query execution
    re-plans shuffles at run time (partition coalescing and skew-join
    splitting), and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, keyed result tables and lineage cuts live below it,
    so that they survive the loss of any executor. Without the setting, a local
    session gets a new folder on this machine, which all its threads share; a
    cluster session raises, since its executors could not read such a folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.match(r"local(\[[^,\]]*(,\s*\d+)?\])?$", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                           "to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
