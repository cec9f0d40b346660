"""Session settings the pipeline relies on.

All time bucketing (hours, days, ten-minute windows) is defined in UTC, so the
session time zone is pinned to UTC. Everything else is left to the caller's
cluster configuration; :func:`build_session` is a convenience for local runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"

#: Session setting with the state partitions of streams started from now on.
STATE_PARTITIONS = "spark.adpulse.statePartitions"


def build_session(app_name: str = "adpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE stays on so shuffle partition counts, skewed joins and broadcast
    decisions are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (dedup keys, running counts) on local disk with
        # checkpointed snapshots instead of executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state."
            "RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hour and day buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode (tests, laptops), a fresh local folder is made
    and registered; on a cluster an unset setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="adpulse-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "adpulse", job,
                        uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a small intermediate result feeds several branches of a plan,
    so the large input behind it is scanned once. A reliable checkpoint
    survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def start_stream(writer, spark: SparkSession, path: str | None = None,
                 state_partitions: int | None = None):
    """Start a streaming query with ``state_partitions``, or else as many as
    the session's ``STATE_PARTITIONS`` says, or else one for each core the
    cluster has now (``defaultParallelism``).

    A new query fixes its shuffle and state partitioning at start and keeps
    it in its checkpoint, so a session-wide default (often 200) would
    otherwise bind every stateful stream for its lifetime. The session
    setting is changed only while the query starts, which clones it.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = (state_partitions or int(spark.conf.get(STATE_PARTITIONS, "0"))
              or max(1, spark.sparkContext.defaultParallelism))
    previous = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        return writer.start(path) if path is not None else writer.start()
    finally:
        spark.conf.set(key, previous)
