"""Session settings and the shared work folder.

Library code never builds a SparkSession; the caller supplies one.  These
helpers only read or fill in settings the jobs rely on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state (the payment ids already counted) lives in RocksDB on local
# disk with changelog checkpoints and a bound on its caches, not in executor memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# (broadcasting a side only when its measured size is under the threshold,
# sort-merge otherwise) and splits skewed shuffle partitions, which matters
# because one renter holds a large share of all rentals.
RECOMMENDED_CONF = {
    **STATE_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    This is the session's checkpoint directory.  A cluster names one through
    ``spark.checkpoint.dir`` (or ``setCheckpointDir``).  Only a local
    session without one (local runs and tests) gets a fresh local folder; on
    a cluster a missing setting is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
            configured = tempfile.mkdtemp(prefix="reelhouse-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
