"""Spark session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder that
the cluster names in ``spark.checkpoint.dir``. Only when a session has no such
folder do we use one in the warehouse directory, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with skew
# handling, and UTC so that dates never shift with the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep every key they have seen; RocksDB holds that state on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hopledger", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; when it is unset, a folder in the session's warehouse
    directory is registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        current = f"{warehouse}/_work"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
