"""Spark session helpers.

`build_session` returns a session configured for the workloads in this package:
adaptive execution with skew-join splitting, UTC session time zone (instants
are compared and reported in UTC), and the Spark UI off.

`work_dir` names a folder for intermediate tables and job outputs inside the
shared checkpoint folder the cluster declares (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small sides are broadcast, by file size before the run and by measured size during it.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a job reading about `input_bytes`.

    Scan splits and shuffle partitions aim at `partition_bytes` each, so a task's
    share fits executor memory; AQE starts from that many shuffle partitions,
    merges small ones and splits skewed ones at run time.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        # Python tasks (CSV body parsing, HTTP fetch) receive Arrow batches of at most this size.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    }


def build_session(app_name: str = "pitwall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return the active session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads `spark.checkpoint.dir` (or the directory set on the SparkContext).
    Raises when neither is set: a machine-local fallback would break on a
    cluster, so callers that run locally must set one explicitly.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pitwall/{name}-{uuid.uuid4().hex[:12]}"
