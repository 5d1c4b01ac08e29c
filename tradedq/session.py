"""Spark session settings and shared folders.

A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``; tradedq reads
it from the session and only creates a folder of its own when running in local mode
with the setting absent (tests, a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tradedq job relies on: UTC session time (timestamps are zone-less),
# adaptive execution for runtime re-planning, skew splitting and partition coalescing, and
# the RocksDB state store, which keeps streaming state (one entry per trade) off the heap.
JOB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tradedq", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONFIG, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context for ``checkpoint()``.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a machine-local
    temporary folder is only used in local mode, when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tradedq-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under ``spark.tradedq.outputDir`` when set,
    else under the shared checkpoint folder."""
    base = spark.conf.get("spark.tradedq.outputDir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/tradedq-output"
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
