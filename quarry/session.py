"""Where jobs keep what they write: snapshots, streaming checkpoints and state tables.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting (tests, a laptop) gets a fresh private folder; a
cluster session without it is an error, because a machine-local folder is not visible to
executors and does not survive the loss of one.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_ROOT_SUBDIR = "quarry"

PARTITION_BYTES = 256 << 20

# Session settings the jobs are planned for on a large cluster. Adaptive execution re-plans
# at every shuffle: it merges small shuffle partitions, turns a join side into a broadcast
# only once its measured size is under the broadcast threshold, and splits a partition that
# holds a hot key; forcing the skew split lets it do so even where the split costs one more
# shuffle (a join that feeds an aggregation on the same key).
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (every ride id seen, every open group) lives on local disk in RocksDB
    # instead of executor memory, with small changelog checkpoints. A query that already
    # has a checkpoint keeps the state store it was started with.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/" + _ROOT_SUBDIR


def shuffle_partitions(input_bytes: int) -> int:
    """With how many partitions shuffles of an input of this size should start."""
    return max(200, -(-input_bytes // PARTITION_BYTES))


def apply_scale_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` to a new session, keeping any the application was started with.

    Adaptive execution merges shuffle partitions but never adds any, so for large inputs pass
    their size: shuffles then start with a partition for every 256 MB, 200 at least.

    Call it right after building the session; settings passed to spark-submit, the builder
    or the defaults file win.
    """
    given = {k for k, _ in spark.sparkContext.getConf().getAll()}
    settings = dict(SCALE_SETTINGS)
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes))
    for key, value in settings.items():
        if key not in given:
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        root = storage_root(spark)
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")


def input_key(*parts: str) -> str:
    """A short stable name for a set of inputs, so state for different inputs never mixes."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job over one set of inputs (streaming state, stored tables)."""
    return f"{storage_root(spark)}/{job}/{input_key(*parts)}"


def run_id() -> str:
    """A sortable, unique id for one run: later runs sort after earlier ones."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"
