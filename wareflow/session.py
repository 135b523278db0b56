"""Session construction and shared storage locations.

Jobs that persist data (warehouse tables, streaming checkpoints, lineage
cuts) write below locations the cluster names in its own settings:
``spark.sql.warehouse.dir`` for tables and ``spark.checkpoint.dir`` for
checkpoints.  Both live on shared storage on a real cluster; nothing here
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and coalesces or splits
# shuffle partitions at run time; the skew-join rule splits hot partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "wareflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Streaming state (every sale id seen, recent counter samples) lives in
    # RocksDB, which keeps large state off the JVM heap.
    conf["spark.sql.streaming.stateStore.providerClass"] = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``.  Only when the session has none
    (a bare local session) is one placed below the warehouse folder and
    registered, so that ``DataFrame.checkpoint()`` and streaming
    checkpoints have a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_dir(root: str, label: str) -> str:
    """A new, unique folder name below ``root`` for one run of a job."""
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def run_scratch(spark: SparkSession, label: str) -> str:
    """A unique scratch folder for one run, below the checkpoint root."""
    return fresh_dir(checkpoint_root(spark), label)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new scratch folder that is removed when the block ends; results must not read it any more then."""
    path = run_scratch(spark, label)
    try:
        yield path
    finally:
        remove_folder(spark, path)
