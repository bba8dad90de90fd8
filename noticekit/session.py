"""Session settings and shared work folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Streaming state (ids already seen, running counts) grows with the data; RocksDB keeps it
# on local disk instead of executor memory, with snapshots in the checkpoint folder.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "noticekit", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    Adaptive execution stays on so Spark can coalesce small shuffles, switch joins to
    broadcast once it has seen the real sizes and split skewed join partitions. Streams
    keep their state in RocksDB. ``checkpoint_dir`` is a new session's folder for working sets and job
    state, which on a cluster must be shared; it defaults to the deployment's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All snapshot timestamps are UTC instants and every date rule is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def hand_out_small_batches(spark: SparkSession) -> None:
    """From now on the session hands rows to Python workers about four megabytes at a time.

    By default it is up to 64 MB, which the executor and each of its workers hold several times over. A
    larger row still goes as a whole.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for working sets and job state.

    It is the one that ``spark.checkpoint.dir`` names. A single-machine session without that setting
    uses the checkpoint folder of its context, or else a fresh one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="noticekit-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/noticekit/{job}/{uuid.uuid4().hex}"
