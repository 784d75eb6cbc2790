"""Spark session helpers and the shared folder for job outputs.

Jobs that write tables (the clean table, the fact table, the landed raw table,
quarantines, streaming checkpoints) put their output under a folder derived from
``spark.checkpoint.dir``.  On a cluster that setting names shared storage that
every executor can reach, so written tables and checkpoints survive the loss of
executors.  Only when it is unset (a laptop, a test) do we pick a scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = "local[*]",
    app_name: str = "meteolake",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed partitions (one province holds a large share of
    the rows).  The session time zone is pinned to UTC because extraction times
    are naive UTC values.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a scratch one only on a local master.

    On a cluster a machine-local folder would be lost with its executor, so an
    unset ``spark.checkpoint.dir`` is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage: jobs checkpoint and stage output there")
        configured = tempfile.mkdtemp(prefix="meteolake-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job's output under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
