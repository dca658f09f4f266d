"""Spark session defaults and the shared work folder.

Everything in the library is plain DataFrame code and runs on any session.  The
settings below are the ones the jobs rely on:

* UTC session time zone, so hours and days are UTC and timestamps print as UTC;
* adaptive execution with skew-join splitting and partition coalescing;
* the RocksDB state store, which the stateful streaming lookups require.

Jobs that write tables, quarantine folders or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir`` (see :func:`work_dir`).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lookback",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to ``spark-submit`` when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs never fall back to a machine-local
    temporary folder, because other executors could not read it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lookback-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``fallback`` only when the session has none.

    Meant for tests and local runs; on a cluster the setting comes from the cluster.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """The stateful streaming lookups (``transformWithState``) need the RocksDB
    state store.  It is a runtime setting read when a query first starts, so set it
    when the session uses another provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
