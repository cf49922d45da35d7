"""Session settings the jobs are written for, and the checkpoint folder.

The jobs rely on adaptive query execution (coalescing, skew-join splitting)
and on ANSI mode (malformed shard dates raise). Library code leaves a running
session's settings as they are, with two exceptions: ``checkpoint_dir`` fills in a
checkpoint folder when the cluster has not named one, and ``unsorted_partitions``
changes one setting while a partitioned table is written.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Partitions that a task writes side by side. Each open file of nested events holds a
# buffer for every column, a few MB in all.
OPEN_FILES = 128


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When a local session names none (as in tests), a fresh folder is created
    and registered; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="clickmart-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


@contextmanager
def unsorted_partitions(spark: SparkSession, open_files: int = OPEN_FILES) -> Iterator[None]:
    """Within this block, tasks write up to ``open_files`` partitions side by side.

    Otherwise each task first sorts its rows by partition, and wide nested rows take many
    times the memory, and then the disk, that they take as Parquet. Only rows of further
    partitions are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(open_files + 1))  # Spark sorts once so many files are open
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def local_session(app: str = "clickmart", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings (tests and examples)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("CLICKMART_DRIVER_MEMORY", "8g")))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
