"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables put them under the session's
``spark.checkpoint.dir``: on a cluster that is a shared, fault-tolerant folder, so a lost
executor never loses a written step.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit large inputs: adaptive execution re-plans joins and partition counts from
# real shuffle sizes, splits skewed join partitions, and lets small sides become broadcasts only
# after their size has been measured at run time.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing or skew splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Input splits of 128 MB keep a scan task's working set well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication keeps every distinct row seen; RocksDB keeps that state on local
    # disk instead of executor memory, and changelog checkpoints upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int = 2000,
    app_name: str = "tradewind",
) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``shuffle_partitions`` is the upper bound adaptive execution starts from; it coalesces
    partitions that turn out small, so the default suits terabytes and still runs small inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be shared storage on a cluster.

    Without one, a session on a single machine uses that machine's temporary folder. On a cluster
    each executor would write to its own disk there, so the job fails with a message instead.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"file://{tempfile.gettempdir()}/tradewind-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
